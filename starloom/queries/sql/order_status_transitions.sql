WITH steps AS (
    SELECT lag(order_status) OVER w AS from_status, order_status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 3600e6 AS hours
    FROM (SELECT DISTINCT * FROM shop_order_changes)
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS change_count, avg(hours) AS mean_hours
FROM steps WHERE hours IS NOT NULL GROUP BY ALL
