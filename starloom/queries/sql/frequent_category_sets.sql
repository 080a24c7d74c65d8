WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM shop_order_items JOIN shop_products USING (product_id) WHERE order_id IS NOT NULL AND category IS NOT NULL
), baskets AS (SELECT count(DISTINCT order_id) AS total FROM members),
grown AS (
    SELECT order_id, [category] AS names FROM members
    UNION ALL
    SELECT order_id, names
    FROM (SELECT order_id, list_append(names, category) AS names
          FROM grown JOIN members USING (order_id) WHERE category > grown.names[-1])
    QUALIFY count(*) OVER (PARTITION BY names) >= greatest(2, (SELECT total / 1000 FROM baskets))
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM grown WHERE len(names) >= 2 GROUP BY names
