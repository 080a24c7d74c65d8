WITH placed AS (SELECT * FROM shop_orders JOIN shop_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
                WHEN NOT EXISTS (FROM placed o WHERE o.order_id = i.order_id) THEN 'no_customer'
                WHEN NOT EXISTS (FROM placed o WHERE o.order_id = i.order_id AND order_purchase_timestamp IS NOT NULL)
                THEN 'no_date'
                WHEN NOT EXISTS (FROM shop_products p WHERE p.product_id = i.product_id) THEN 'no_product'
                WHEN NOT EXISTS (FROM shop_sellers s WHERE s.seller_id = i.seller_id) THEN 'no_seller'
                WHEN price IS NULL OR isnan(price) THEN 'no_price'
                WHEN freight_value IS NULL OR isnan(freight_value) THEN 'no_freight' END AS reason
    FROM shop_order_items i
)
SELECT * FROM judged WHERE reason IS NOT NULL
