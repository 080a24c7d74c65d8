WITH running AS (
    SELECT product_category_name,
           count(*) FILTER (year = 2017) OVER whole AS old_count, count(*) FILTER (year = 2018) OVER whole AS new_count,
           count(*) FILTER (year = 2017) OVER up_to AS old_part, count(*) FILTER (year = 2018) OVER up_to AS new_part
    FROM shop_order_items JOIN {{shared/dated_orders}} USING (order_id) JOIN {{shared/categories}} USING (product_id)
    WHERE isfinite(price)
    WINDOW whole AS (PARTITION BY product_category_name), up_to AS (PARTITION BY product_category_name ORDER BY price)
)
SELECT product_category_name, old_count, new_count, max(abs(old_part / old_count - new_part / new_count)) AS ks_distance
FROM running WHERE old_count > 0 AND new_count > 0 GROUP BY ALL
