SELECT DISTINCT seller_id, seller_city, seller_state, zip_prefix, geo_key
FROM shop_sellers LEFT JOIN {{dim_geolocation}} ON seller_zip_code_prefix = zip_prefix
