SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id
FROM shop_order_items i JOIN shop_orders o USING (order_id) JOIN shop_customers c USING (customer_id)
