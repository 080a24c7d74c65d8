SELECT * FROM {{shared/column_statistics}} WHERE table_name IN ('shop_order_items', 'shop_orders')
