SELECT table_name, column_name, value AS missing_value, count(*) AS row_count
FROM {{shared/foreign_keys}} WHERE is_orphan GROUP BY ALL
