SELECT year, category, sum(price + freight_value) AS revenue
FROM {{shared/sales_by_person}} WHERE year = 2018 AND category <> 'N/A'
GROUP BY year, category ORDER BY round(revenue, 2) DESC, category LIMIT 10
