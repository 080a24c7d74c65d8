-- Every value of the seven sources as text, and as a number where its column is numeric.
WITH cells AS (
    SELECT 'customers' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sellers' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'translation' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_translation)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geolocation' AS source_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_geolocation)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT 'shop_' || source_name AS table_name, column_name, data_type, is_row, text,
       CASE WHEN data_type = 'FLOAT' THEN text::FLOAT::DOUBLE
            WHEN data_type IN ('INTEGER', 'DOUBLE') THEN text::DOUBLE END AS number,
       if(isfinite(number), number, NULL) AS value
FROM {{shared/declared_columns}} LEFT JOIN (SELECT *, true AS is_row FROM cells) USING (source_name, column_name)
