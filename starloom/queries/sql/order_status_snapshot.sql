WITH stays AS (
    SELECT order_status, changed_at::DATE AS since,
           lead(changed_at::DATE) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS until
    FROM (SELECT DISTINCT * FROM shop_order_changes)
), touched AS (SELECT DISTINCT unnest([since, until]) AS snapshot_date, order_status FROM stays)
SELECT snapshot_date, t.order_status,
       count(*) FILTER (since = snapshot_date) AS arrivals, count(*) FILTER (until = snapshot_date) AS departures,
       count(*) FILTER (since <= snapshot_date AND coalesce(until > snapshot_date, true)) AS order_count
FROM touched t JOIN stays s ON t.order_status IS NOT DISTINCT FROM s.order_status
WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
