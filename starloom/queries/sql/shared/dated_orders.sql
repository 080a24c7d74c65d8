SELECT *, order_purchase_timestamp::DATE AS purchase_date, year(order_purchase_timestamp)::INT AS year,
       date_trunc('month', order_purchase_timestamp)::DATE AS month_start
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
