SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       date_trunc('month', order_purchase_timestamp)::DATE AS month_start
FROM {{shared/priced_items}} JOIN {{orders_upsert}} USING (order_id) WHERE order_purchase_timestamp IS NOT NULL
