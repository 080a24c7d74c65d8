WITH persons AS (
    SELECT customer_unique_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(exact_amount) AS exact
    FROM {{shared/lines}} JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, order_count, exact::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY exact) - 1) // count(*) OVER ())::INT AS monetary_score
FROM persons
