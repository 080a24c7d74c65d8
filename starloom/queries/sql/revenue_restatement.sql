WITH exported AS (SELECT month_start, sum(exact_amount) AS before FROM {{shared/lines}} GROUP BY ALL),
latest AS (
    SELECT month_start, sum(price::VARCHAR::DECIMAL(28, 2) + freight_value::VARCHAR::DECIMAL(28, 2)) AS after
    FROM {{fact_incremental_load}} GROUP BY ALL
)
SELECT month_start, coalesce(before, 0)::DOUBLE AS exported_revenue, coalesce(after, 0)::DOUBLE AS current_revenue,
       (coalesce(after, 0) - coalesce(before, 0))::DOUBLE AS difference
FROM exported FULL JOIN latest USING (month_start)
