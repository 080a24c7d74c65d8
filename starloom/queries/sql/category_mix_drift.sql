WITH shares AS (
    SELECT month_start, product_category_name AS category, count(*) AS lines,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM shop_order_items JOIN {{shared/dated_orders}} USING (order_id) JOIN {{shared/categories}} USING (product_id)
    GROUP BY month_start, product_category_name
), earlier AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, category, share FROM shares)
SELECT coalesce(s.month_start, e.month_start) AS month_start, sum(s.lines)::BIGINT AS line_count,
       if(count(e.share) > 0, sum(abs(coalesce(s.share, 0) - coalesce(e.share, 0))) / 2, NULL) AS mix_distance,
       if(count(e.share) > 0, count(*) - count(e.share), NULL) AS new_categories
FROM shares s FULL JOIN earlier e ON s.month_start = e.month_start AND s.category IS NOT DISTINCT FROM e.category
GROUP BY 1 HAVING line_count > 0
