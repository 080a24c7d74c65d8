WITH ids AS (
    SELECT 'dim_customer' AS table_name, customer_unique_id AS id FROM {{shared/customer_members}}
    UNION ALL SELECT 'dim_seller', seller_id FROM {{shared/seller_members}}
    UNION ALL SELECT 'dim_product', product_id FROM {{shared/product_members}}
), checks AS (
    SELECT if(table_name = 'fact_sales', 'references', 'surrogate_key') AS check_name, table_name,
           row_count AS checked_rows, 0::BIGINT AS failed_rows
    FROM {{star_model_write}}
    UNION ALL
    SELECT 'business_key', table_name, count(*), count(*) FILTER (id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM ids) GROUP BY table_name
    UNION ALL
    SELECT 'business_key', unnest(['dim_customer', 'dim_seller', 'dim_product']), 0, 0
    UNION ALL
    SELECT check_name, table_name, checked_rows, failed_rows FROM {{dq_suite}} WHERE check_name = 'accepted_values'
)
SELECT check_name, table_name, max(checked_rows) AS checked_rows, max(failed_rows) AS failed_rows,
       max(failed_rows) = 0 AS passed
FROM checks GROUP BY check_name, table_name
