WITH folded AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city,
           trim(regexp_replace(lower(strip_accents(geolocation_city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS city
    FROM shop_geolocation
)
SELECT zip_prefix, city, (sum(count(*)) OVER (PARTITION BY zip_prefix))::BIGINT AS sample_count,
       count(*) AS agreeing_count, count(DISTINCT geolocation_city) AS spelling_count
FROM folded WHERE zip_prefix IS NOT NULL AND city <> '' GROUP BY zip_prefix, city
QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) = 1
