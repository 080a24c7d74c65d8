SELECT order_id, order_status, surrogate_key(struct_pack(order_status)) AS status_key FROM shop_orders
