SELECT order_id, year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       day(purchase_date)::INT AS day, quarter(purchase_date)::INT AS quarter
FROM {{purchase_date}}
