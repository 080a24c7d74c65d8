SELECT year, category, count(*) AS line_count, sum(price + freight_value) AS revenue FROM {{star_join}} GROUP BY ALL
