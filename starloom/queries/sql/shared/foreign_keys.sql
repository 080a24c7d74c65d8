-- Every foreign key value. An empty table still gives one row, which is no is_row.
SELECT * FROM (SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name) LEFT JOIN (
    SELECT true AS is_row, order_id::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_orders p WHERE p.order_id = c.order_id) AS is_orphan
    FROM shop_order_items c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name) LEFT JOIN (
    SELECT true AS is_row, product_id::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_products p WHERE p.product_id = c.product_id) AS is_orphan
    FROM shop_order_items c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_order_items' AS table_name, 'seller_id' AS column_name) LEFT JOIN (
    SELECT true AS is_row, seller_id::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_sellers p WHERE p.seller_id = c.seller_id) AS is_orphan
    FROM shop_order_items c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name) LEFT JOIN (
    SELECT true AS is_row, customer_id::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_customers p WHERE p.customer_id = c.customer_id) AS is_orphan
    FROM shop_orders c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_products' AS table_name, 'product_category_name' AS column_name) LEFT JOIN (
    SELECT true AS is_row, product_category_name::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_translation p WHERE p.product_category_name = c.product_category_name) AS is_orphan
    FROM shop_products c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name) LEFT JOIN (
    SELECT true AS is_row, customer_zip_code_prefix::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_geolocation p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix) AS is_orphan
    FROM shop_customers c) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name) LEFT JOIN (
    SELECT true AS is_row, seller_zip_code_prefix::VARCHAR AS value,
           value IS NOT NULL AND NOT EXISTS (
               FROM shop_geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix) AS is_orphan
    FROM shop_sellers c) ON true
