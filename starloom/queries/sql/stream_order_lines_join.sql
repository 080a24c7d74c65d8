SELECT * FROM shop_order_items JOIN shop_orders USING (order_id)
