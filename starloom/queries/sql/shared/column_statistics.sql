SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(text) AS null_count,
       count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL) AS distinct_count,
       min(text) FILTER (number IS NULL) AS min_text, max(text) FILTER (number IS NULL) AS max_text,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM {{shared/cells}} GROUP BY table_name, column_name
