SELECT seller_state, year, quarter, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(price + freight_value) AS revenue
FROM {{shared/sales_by_person}} GROUP BY ALL
