WITH placed AS (
    SELECT customer_unique_id, month_start, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {{shared/purchases}}
), sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons, cohort_size, active_persons / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
