SELECT received_at::DATE AS received_date, count(*) AS change_count,
       count(*) FILTER (customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL)
           AS incomplete_count,
       count(*) FILTER (order_status NOT IN
           {{shared/accepted_statuses}})
           AS bad_status_count,
       count(customer_id) FILTER (known IS NULL) AS unknown_customer_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM shop_order_changes)
LEFT JOIN (SELECT DISTINCT customer_id, true AS known FROM shop_customers) USING (customer_id)
GROUP BY received_date
