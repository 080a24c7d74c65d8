WITH lines AS (
    SELECT order_id, order_item_id, product_id, product_category_name,
           try_cast(price::VARCHAR AS DECIMAL(28, 2)) AS cents
    FROM shop_order_items JOIN {{shared/categories}} USING (product_id) WHERE isfinite(price)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY cents) AS place,
           count(*) OVER (PARTITION BY product_category_name) AS n
    FROM lines
), fenced AS (
    SELECT *, max(if(place = ceil(n / 4), cents, NULL)) OVER (PARTITION BY product_category_name) AS low,
           max(if(place = ceil(3 * n / 4), cents, NULL)) OVER (PARTITION BY product_category_name) AS high
    FROM placed
)
SELECT order_id, order_item_id, product_id, product_category_name, cents::DOUBLE AS price,
       low::DOUBLE AS q1, high::DOUBLE AS q3, if(cents < low, 'low', 'high') AS side
FROM fenced WHERE cents < low - 3 * (high - low) OR cents > high + 3 * (high - low)
