SELECT substr(table_name, 6) AS source_name, column_name, ordinal_position AS place, data_type
FROM information_schema.columns
WHERE table_name IN ('shop_customers', 'shop_sellers', 'shop_products', 'shop_orders', 'shop_order_items',
                     'shop_translation', 'shop_geolocation')
