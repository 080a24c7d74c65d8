WITH keys AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, key_value) AS copies FROM {{shared/primary_keys}}
), verdicts AS (
    SELECT 'not_null' AS check_name, table_name, column_names, is_row, key_value IS NULL AS fails FROM keys
    UNION ALL SELECT 'unique_key', table_name, column_names, is_row, key_value IS NOT NULL AND copies > 1 FROM keys
    UNION ALL SELECT 'references', table_name, column_name, is_row, is_orphan FROM {{shared/foreign_keys}}
    UNION ALL
    SELECT 'accepted_values', 'shop_orders', 'order_status', true,
           order_status NOT IN {{shared/accepted_statuses}}
    FROM shop_orders
    UNION ALL SELECT 'accepted_values', 'shop_orders', 'order_status', NULL, NULL
)
SELECT check_name, table_name, column_names, count(is_row) AS checked_rows,
       count(is_row) FILTER (fails) AS failed_rows, failed_rows = 0 AS passed
FROM verdicts GROUP BY check_name, table_name, column_names
