SELECT * FROM {{dimension_row_counts}}
UNION ALL SELECT 'fact_sales', count(*) FROM {{shared/sales_by_person}}
