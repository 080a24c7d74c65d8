SELECT 'dim_geolocation' AS table_name, count(*) AS row_count FROM {{dim_geolocation}}
UNION ALL SELECT 'dim_customer', count(*) FROM {{shared/customer_members}}
UNION ALL SELECT 'dim_product', count(*) FROM {{shared/product_members}}
UNION ALL SELECT 'dim_seller', count(*) FROM {{shared/seller_members}}
UNION ALL SELECT 'dim_date', count(*) FROM {{dim_date}}
