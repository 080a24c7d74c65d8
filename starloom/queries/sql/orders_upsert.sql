SELECT o.*, 'kept' AS merge_action FROM shop_orders o ANTI JOIN shop_order_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       if(EXISTS (FROM shop_orders o WHERE o.order_id = c.order_id), 'updated', 'inserted')
FROM {{stream_order_status}} c
