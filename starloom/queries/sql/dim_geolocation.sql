SELECT geolocation_zip_code_prefix AS zip_prefix,
       avg(geolocation_lat::DOUBLE) AS latitude, avg(geolocation_lng::DOUBLE) AS longitude,
       coalesce(geolocation_zip_code_prefix::BIGINT, 2147483648) AS geo_key
FROM shop_geolocation GROUP BY geolocation_zip_code_prefix
