WITH routed AS (
    SELECT freight_value,
           2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2
                                + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2)) AS km
    FROM {{shared/lines}}
    JOIN shop_customers USING (customer_id)
    JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM shop_sellers) USING (seller_id)
    LEFT JOIN {{shared/zip_centroids}} a ON seller_zip_code_prefix = a.zip
    LEFT JOIN {{shared/zip_centroids}} b ON customer_zip_code_prefix = b.zip
)
SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS line_count, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight
FROM routed GROUP BY band_km
