SELECT customer_unique_id, address_count, count(*) AS line_count, sum(amount) AS revenue,
       sum(amount) * (address_count - 1) AS overstated_revenue
FROM {{shared/lines}}
JOIN shop_customers USING (customer_id)
JOIN (SELECT customer_unique_id, count(*) AS address_count FROM {{shared/customer_members}} GROUP BY ALL)
     USING (customer_unique_id)
WHERE address_count > 1 GROUP BY customer_unique_id, address_count
