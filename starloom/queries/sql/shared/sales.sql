-- Fact rows before the customer member is chosen.
SELECT i.order_id, i.order_item_id, i.price, i.freight_value, p.*, d.*, p AS product_member, s AS seller_member,
       s.seller_id, s.seller_city, s.seller_state, s.zip_prefix AS seller_zip,
       c.customer_unique_id, c.customer_city AS own_city, c.customer_state AS own_state, c.zip_prefix AS own_zip
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN {{shared/located_customers}} c ON o.customer_id = c.customer_id
JOIN {{shared/product_members}} p ON i.product_id = p.product_id
JOIN {{shared/seller_members}} s ON i.seller_id = s.seller_id
JOIN {{dim_date}} d ON o.order_purchase_timestamp::DATE = d.purchase_date
WHERE NOT isnan(i.price) AND NOT isnan(i.freight_value)
