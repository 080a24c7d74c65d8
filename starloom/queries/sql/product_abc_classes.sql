WITH products AS (
    SELECT product_id, sum(exact_amount) AS exact FROM {{shared/priced_items}}
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING exact > 0
), running AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(exact) OVER w AS so_far, sum(exact) OVER () AS total
    FROM products WINDOW w AS (ORDER BY exact DESC, product_id)
)
SELECT product_id, exact::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - exact) * 100 < total * 80 THEN 'A'
            WHEN (so_far - exact) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
