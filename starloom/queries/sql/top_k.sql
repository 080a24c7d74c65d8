SELECT * FROM {{revenue_by_group}} ORDER BY round(revenue, 2) DESC, year, category LIMIT 10
