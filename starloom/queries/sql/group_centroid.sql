SELECT geolocation_state, count(*) AS sample_count,
       avg(geolocation_lat::DOUBLE) AS latitude, avg(geolocation_lng::DOUBLE) AS longitude
FROM shop_geolocation GROUP BY geolocation_state
