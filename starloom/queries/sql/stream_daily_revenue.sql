SELECT purchase_date, count(*) AS line_count, sum(amount) AS revenue, sum(freight_value) AS freight_total
FROM {{shared/lines}} GROUP BY purchase_date
