SELECT order_id, count(DISTINCT c.change_id) AS change_count,
       l.order_status AS current_status, l.order_purchase_timestamp AS purchased_at,
       min(c.changed_at) FILTER (c.order_status = 'approved') AS approved_at,
       min(c.changed_at) FILTER (c.order_status = 'shipped') AS shipped_at,
       min(c.changed_at) FILTER (c.order_status = 'delivered') AS delivered_at,
       min(c.changed_at) FILTER (c.order_status = 'canceled') AS canceled_at,
       (epoch_us(delivered_at) - epoch_us(purchased_at)) / 3.6e9 AS hours_to_deliver
FROM shop_order_changes c JOIN {{stream_order_status}} l USING (order_id)
GROUP BY order_id, l.order_status, l.order_purchase_timestamp
