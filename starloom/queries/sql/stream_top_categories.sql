SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY round(sum(price + freight_value), 2) DESC, category))::INT
           AS category_rank,
       category, sum(price + freight_value) AS revenue
FROM {{shared/sales_by_person}} WHERE category <> 'N/A' GROUP BY year, category QUALIFY category_rank <= 10
