SELECT * FROM {{shared/dated_orders}} JOIN shop_customers USING (customer_id)
WHERE order_id IS NOT NULL AND customer_unique_id IS NOT NULL
