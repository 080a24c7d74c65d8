WITH counted AS (
    SELECT table_name, column_name, text, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
    FROM {{shared/cells}}
    WHERE regexp_matches(column_name, '_(status|city|state|category_name)$') AND table_name <> 'shop_translation'
    GROUP BY table_name, column_name, text
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, text))::INT AS value_rank,
       text AS column_value, row_count, row_share
FROM counted WHERE text IS NOT NULL QUALIFY value_rank <= 10
