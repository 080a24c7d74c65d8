SELECT year, product_category_name,
       (row_number() OVER (PARTITION BY year, product_category_name
                           ORDER BY sum(exact_amount) DESC, product_id))::INT AS product_rank,
       product_id, count(*) AS line_count, sum(exact_amount)::DOUBLE AS revenue
FROM {{shared/lines}} JOIN {{shared/categories}} USING (product_id) WHERE product_category_name IS NOT NULL
GROUP BY year, product_category_name, product_id QUALIFY product_rank <= 10
