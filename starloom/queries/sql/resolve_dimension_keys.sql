SELECT order_id, order_item_id, product_key, customer_key, seller_key
FROM {{order_lines_join}}
LEFT JOIN {{dim_product}} USING (product_id)
LEFT JOIN {{dim_customer}} USING (customer_unique_id)
LEFT JOIN {{dim_seller}} USING (seller_id)
