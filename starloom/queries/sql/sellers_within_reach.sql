WITH areas AS (
    SELECT zip, lat, lng, count(DISTINCT customer_id) AS account_count
    FROM shop_customers JOIN {{shared/zip_centroids}} ON customer_zip_code_prefix = zip GROUP BY ALL
), sites AS (
    SELECT seller_id, lat, lng
    FROM shop_sellers JOIN {{shared/zip_centroids}} ON seller_zip_code_prefix = zip WHERE seller_id IS NOT NULL
), pairs AS (
    SELECT zip, account_count, seller_id,
           2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2
                                + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2)) AS km
    FROM areas a LEFT JOIN sites b ON true
)
SELECT zip AS zip_prefix, account_count, count(DISTINCT seller_id) FILTER (km <= 50) AS sellers_within_50km,
       min(km) AS nearest_seller_km
FROM pairs GROUP BY zip, account_count
