WITH listed AS (
    SELECT 'product' AS dimension_name, product_id AS business_id FROM shop_products
    UNION SELECT 'seller', seller_id FROM shop_sellers
), sold AS (
    SELECT 'product' AS dimension_name, product_id AS business_id FROM shop_order_items
    UNION ALL SELECT 'seller', seller_id FROM shop_order_items
), members AS (FROM listed UNION FROM sold UNION SELECT 'product', NULL UNION SELECT 'seller', NULL)
SELECT *,
       CASE WHEN business_id IS NULL THEN 'unknown'
            WHEN EXISTS (FROM listed l WHERE l.dimension_name = m.dimension_name AND l.business_id = m.business_id)
            THEN 'listed' ELSE 'inferred' END AS member_kind,
       (SELECT count(*) FROM sold s
        WHERE s.dimension_name = m.dimension_name AND s.business_id IS NOT DISTINCT FROM m.business_id) AS line_count,
       surrogate_key(struct_pack(business_id)) AS member_key
FROM members m
