SELECT geolocation_zip_code_prefix AS zip,
       radians(avg(geolocation_lat::DOUBLE) FILTER (isfinite(geolocation_lat))) AS lat,
       radians(avg(geolocation_lng::DOUBLE) FILTER (isfinite(geolocation_lng))) AS lng
FROM shop_geolocation WHERE zip IS NOT NULL
GROUP BY zip HAVING lat IS NOT NULL AND lng IS NOT NULL
