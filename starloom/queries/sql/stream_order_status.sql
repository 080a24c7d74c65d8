SELECT order_id, customer_id, order_status, order_purchase_timestamp, changed_at, change_id
FROM shop_order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
