SELECT order_status, count(*) AS row_count, count(*) / (SELECT count(*) FROM shop_orders) AS row_share,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM shop_orders
WHERE order_status NOT IN {{shared/accepted_statuses}}
GROUP BY order_status
