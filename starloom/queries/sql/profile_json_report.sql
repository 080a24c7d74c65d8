SELECT table_name, column_name, row_count, null_count, distinct_count, min_value, max_value, mean_value
FROM {{shared/column_statistics}} WHERE table_name NOT IN ('shop_translation', 'shop_geolocation')
