SELECT file_name,
       max(as_text) FILTER (place = list_position(header, 'order_id')) AS order_id,
       max(as_text) FILTER (place = list_position(header, 'customer_id')) AS customer_id,
       max(as_text) FILTER (place = list_position(header, 'order_status')) AS order_status,
       max(as_time) FILTER (place = list_position(header, 'order_purchase_timestamp')) AS order_purchase_timestamp
FROM {{shared/csv_cells}}
WHERE source_name = 'orders'
  AND list_has_all(header, ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp'])
GROUP BY file_name, line_no
