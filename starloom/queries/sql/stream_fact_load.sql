SELECT order_id, product_id, category, customer_unique_id, seller_id, purchase_date, price, freight_value
FROM {{shared/sales_by_address}}
