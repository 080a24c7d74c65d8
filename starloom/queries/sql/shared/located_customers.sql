SELECT c.*, g.zip_prefix, g.geo_key
FROM shop_customers c LEFT JOIN {{dim_geolocation}} g ON c.customer_zip_code_prefix = g.zip_prefix
