SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS version_count
FROM {{shared/primary_keys}} WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
