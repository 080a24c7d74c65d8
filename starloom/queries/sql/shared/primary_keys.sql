-- Every primary key value. An empty table still gives one row, which is no is_row.
SELECT * FROM (SELECT 'shop_customers' AS table_name, 'customer_id' AS column_names) LEFT JOIN (
    SELECT true AS is_row, customer_id AS key_value, t::VARCHAR AS whole_row
    FROM shop_customers t) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_sellers' AS table_name, 'seller_id' AS column_names) LEFT JOIN (
    SELECT true AS is_row, seller_id AS key_value, t::VARCHAR AS whole_row
    FROM shop_sellers t) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_products' AS table_name, 'product_id' AS column_names) LEFT JOIN (
    SELECT true AS is_row, product_id AS key_value, t::VARCHAR AS whole_row
    FROM shop_products t) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_orders' AS table_name, 'order_id' AS column_names) LEFT JOIN (
    SELECT true AS is_row, order_id AS key_value, t::VARCHAR AS whole_row
    FROM shop_orders t) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_translation' AS table_name, 'product_category_name' AS column_names) LEFT JOIN (
    SELECT true AS is_row, product_category_name AS key_value, t::VARCHAR AS whole_row
    FROM shop_translation t) ON true
UNION ALL
SELECT * FROM (SELECT 'shop_order_items' AS table_name, 'order_id,order_item_id' AS column_names) LEFT JOIN (
    SELECT true AS is_row, order_id || '|' || order_item_id AS key_value, t::VARCHAR AS whole_row
    FROM shop_order_items t) ON true
