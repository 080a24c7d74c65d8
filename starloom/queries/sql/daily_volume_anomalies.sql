WITH calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM {{shared/dated_orders}}
), counted AS (
    SELECT purchase_date, count(year) AS order_rows
    FROM calendar LEFT JOIN {{shared/dated_orders}} USING (purchase_date) GROUP BY purchase_date
), compared AS (
    SELECT *, if(count(*) OVER w = 28, avg(order_rows) OVER w, NULL) AS baseline_mean,
           if(count(*) OVER w = 28, stddev_samp(order_rows) OVER w, NULL) AS baseline_stddev
    FROM counted WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN order_rows > baseline_mean + 3 * baseline_stddev + 1e-9 THEN 'high'
               WHEN order_rows < baseline_mean - 3 * baseline_stddev - 1e-9 THEN 'low' ELSE 'none' END AS anomaly
FROM compared
