SELECT 'dim_customer' AS dimension_name, customer_unique_id AS business_id, customer_city AS city,
       customer_state AS state, zip_prefix, NULL::VARCHAR AS category, NULL::DATE AS purchase_date
FROM {{shared/customer_members}}
UNION ALL SELECT 'dim_seller', seller_id, seller_city, seller_state, zip_prefix, NULL, NULL
FROM {{shared/seller_members}}
UNION ALL SELECT 'dim_product', product_id, NULL, NULL, NULL, category, NULL FROM {{shared/product_members}}
UNION ALL SELECT 'dim_geolocation', NULL, NULL, NULL, zip_prefix, NULL, NULL FROM {{dim_geolocation}}
UNION ALL SELECT 'dim_date', NULL, NULL, NULL, NULL, NULL, purchase_date FROM {{dim_date}}
