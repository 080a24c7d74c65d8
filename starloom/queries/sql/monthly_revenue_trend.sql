WITH monthly AS (
    SELECT product_category_name, month_start, sum(exact_amount) AS exact
    FROM {{shared/lines}} JOIN {{shared/categories}} USING (product_id) GROUP BY ALL
)
SELECT m.product_category_name, m.month_start, m.exact::DOUBLE AS revenue,
       (sum(e.exact) FILTER (year(e.month_start) = year(m.month_start)))::DOUBLE AS year_to_date,
       revenue / nullif(max(e.exact) FILTER (e.month_start = m.month_start - INTERVAL 1 MONTH), 0) AS month_ratio,
       revenue / nullif(max(e.exact) FILTER (e.month_start = m.month_start - INTERVAL 1 YEAR), 0) AS year_ratio
FROM monthly m
JOIN monthly e ON m.product_category_name IS NOT DISTINCT FROM e.product_category_name
              AND e.month_start <= m.month_start
GROUP BY m.product_category_name, m.month_start, m.exact
