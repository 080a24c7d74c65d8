SELECT order_id, order_purchase_timestamp, date_key
FROM shop_orders LEFT JOIN {{dim_date}} ON order_purchase_timestamp::DATE = purchase_date
