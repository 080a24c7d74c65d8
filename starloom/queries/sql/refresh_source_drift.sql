WITH a AS {{shared/source_gaps}}, b AS (
    WITH shop_customers AS {{shared/later_customers}}, shop_orders AS {{shared/later_orders}},
         shop_order_items AS {{shared/later_order_items}}, shop_sellers AS (FROM shop_next_sellers),
         shop_products AS (FROM shop_next_products), shop_geolocation AS (FROM shop_next_geolocation)
    FROM {{shared/source_gaps}}
)
SELECT source_name, column_name, a.n AS old_rows, b.n AS new_rows, a.missing AS old_missing, b.missing AS new_missing,
       a.mean AS old_mean, b.mean AS new_mean,
       abs(b.share - a.share) > a.share / 10
           OR coalesce(abs(b.mean - a.mean) > abs(a.mean) / 10, a.mean IS DISTINCT FROM b.mean) AS drifted
FROM a JOIN b USING (source_name, column_name)
