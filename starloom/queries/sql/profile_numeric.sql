SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(number) AS null_count,
       count(number) - count(value) AS non_finite_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM {{shared/cells}}
WHERE table_name IN ('shop_order_items', 'shop_products', 'shop_geolocation') AND data_type <> 'VARCHAR'
GROUP BY table_name, column_name
