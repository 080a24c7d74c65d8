SELECT order_id, purchase_date, count(price) AS line_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT seller_id) AS seller_count,
       coalesce(sum(price), 0) AS price_total, coalesce(sum(freight_value), 0) AS freight_total
FROM (SELECT order_id, min(order_purchase_timestamp)::DATE AS purchase_date
      FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
LEFT JOIN {{shared/priced_items}} USING (order_id)
GROUP BY order_id, purchase_date
