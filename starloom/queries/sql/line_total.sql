SELECT order_id, order_item_id, price + freight_value AS line_total FROM shop_order_items
