SELECT DISTINCT customer_unique_id, customer_city, customer_state, zip_prefix, geo_key
FROM {{shared/located_customers}}
