SELECT file_name,
       max(as_text) FILTER (place = 1) AS order_id, max(as_int) FILTER (place = 2) AS order_item_id,
       max(as_text) FILTER (place = 3) AS product_id, max(as_text) FILTER (place = 4) AS seller_id,
       max(as_number) FILTER (place = 5) AS price, max(as_number) FILTER (place = 6) AS freight_value
FROM {{shared/csv_cells}} WHERE source_name = 'order_items' GROUP BY file_name, line_no
