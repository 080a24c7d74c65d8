SELECT file_name,
       max(as_text) FILTER (place = 1) AS customer_id, max(as_text) FILTER (place = 2) AS customer_unique_id,
       max(as_int) FILTER (place = 3) AS customer_zip_code_prefix,
       max(as_text) FILTER (place = 4) AS customer_city, max(as_text) FILTER (place = 5) AS customer_state
FROM {{shared/csv_cells}} WHERE source_name = 'customers' GROUP BY file_name, line_no
