SELECT seller_state, customer_state, count(*) AS line_count, sum(amount) AS revenue, avg(freight_value) AS mean_freight,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS destination_share
FROM {{shared/lines}}
JOIN shop_customers USING (customer_id)
JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) USING (seller_id)
GROUP BY seller_state, customer_state
