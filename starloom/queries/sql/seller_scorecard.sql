SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS account_count,
       sum(amount) AS revenue, median(price) AS median_price,
       count(*) FILTER (order_status = 'canceled') / count(*) AS canceled_share,
       min(purchase_date) AS first_sale, max(purchase_date) AS last_sale
FROM {{shared/lines}} WHERE seller_id IS NOT NULL GROUP BY seller_id
