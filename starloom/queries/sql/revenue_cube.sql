SELECT grouping(year, customer_state, product_category_name)::INT AS rolled_up,
       year, customer_state, product_category_name,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
FROM {{shared/lines}} JOIN shop_customers USING (customer_id) JOIN {{shared/categories}} USING (product_id)
GROUP BY CUBE (year, customer_state, product_category_name) HAVING count(*) > 0
