SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(*) FILTER (regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii_count,
       count(DISTINCT text) AS distinct_count, min(text) AS min_value, max(text) AS max_value,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM {{shared/cells}} WHERE data_type = 'VARCHAR' GROUP BY table_name, column_name
