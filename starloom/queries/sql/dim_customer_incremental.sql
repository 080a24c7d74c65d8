WITH added AS (
    SELECT customer_unique_id, customer_city, customer_state, zip_prefix, geo_key
    FROM shop_customer_changes LEFT JOIN {{dim_geolocation}} ON customer_zip_code_prefix = zip_prefix
    WHERE NOT is_deleted
    EXCEPT FROM {{shared/customer_members}}
)
SELECT customer_unique_id, customer_city, customer_state, zip_prefix, false AS is_new, customer_key AS earlier_key,
       customer_key
FROM {{dim_customer}}
UNION ALL
SELECT customer_unique_id, customer_city, customer_state, zip_prefix, true, NULL, surrogate_key(added) FROM added
