SELECT year AS ano, month AS mes, customer_state AS estado_cliente, count(*) AS itens,
       sum(price + freight_value) AS faturamento
FROM {{shared/sales_by_person}} GROUP BY ALL
