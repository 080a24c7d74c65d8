SELECT surrogate_key(product_member) AS product_key, surrogate_key(customer_member) AS customer_key,
       surrogate_key(seller_member) AS seller_key, date_key, order_id, price, freight_value
FROM {{shared/sales_by_address}}
