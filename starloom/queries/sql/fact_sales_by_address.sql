SELECT order_id, product_id, category, customer_unique_id, customer_city, customer_state, customer_zip,
       seller_id, seller_city, seller_state, seller_zip, purchase_date, price, freight_value,
       surrogate_key(product_member) AS product_key, surrogate_key(customer_member) AS customer_key,
       surrogate_key(seller_member) AS seller_key, date_key
FROM {{shared/sales_by_address}}
