WITH amounts AS (
    SELECT year, unnest(['price', 'freight_value']) AS column_name, unnest([price, freight_value]) AS number,
           true AS is_row
    FROM shop_order_items JOIN (SELECT DISTINCT order_id, year FROM {{shared/dated_orders}}) USING (order_id)
    UNION ALL SELECT unnest([2017, 2018]), 'price', NULL, NULL
    UNION ALL SELECT unnest([2017, 2018]), 'freight_value', NULL, NULL
), metrics AS (
    SELECT year, column_name,
           unnest(['row_count', 'missing_share', 'distinct_count', 'min', 'max', 'mean', 'stddev', 'median']) AS metric,
           unnest([count(is_row), (count(is_row) - count(v)) / nullif(count(is_row), 0), count(DISTINCT v),
                   min(v), max(v), avg(v), stddev_samp(v), median(v)]) AS value
    FROM (SELECT *, if(isfinite(number), number, NULL) AS v FROM amounts) GROUP BY year, column_name
)
SELECT column_name, metric, max(value) FILTER (year = 2017) AS old_value, max(value) FILTER (year = 2018) AS new_value,
       (new_value - old_value) / nullif(abs(old_value), 0) AS relative_change,
       coalesce(abs(relative_change) > 0.1, old_value IS DISTINCT FROM new_value) AS drifted
FROM metrics GROUP BY column_name, metric
