WITH resolved AS (
    FROM {{shared/priced_items}}
    WHERE order_id IN (SELECT order_id FROM {{shared/purchases}})
      AND product_id IN (SELECT product_id FROM shop_products) AND seller_id IN (SELECT seller_id FROM shop_sellers)
), ordered AS (SELECT amount, product_id, customer_unique_id FROM resolved JOIN {{shared/purchases}} USING (order_id)),
addressed AS (FROM ordered JOIN {{shared/customer_members}} USING (customer_unique_id)),
totals(step_no, step, line_count, revenue) AS (
    SELECT 1, 'priced', count(*), sum(amount) FROM {{shared/priced_items}}
    UNION ALL SELECT 2, 'resolved', count(*), sum(amount) FROM resolved
    UNION ALL SELECT 3, 'orders', count(*), sum(amount) FROM ordered
    UNION ALL SELECT 4, 'addresses', count(*), sum(amount) FROM addressed
    UNION ALL SELECT 5, 'categories', count(*), sum(amount)
    FROM addressed JOIN {{shared/product_members}} USING (product_id)
    UNION ALL SELECT 6, 'sellers', count(*), sum(price + freight_value)
    FROM {{shared/sales_by_person}} WHERE isfinite(price) AND isfinite(freight_value)
)
SELECT * REPLACE (coalesce(revenue, 0) AS revenue) FROM totals
