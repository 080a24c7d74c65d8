SELECT customer_id, customer_zip_code_prefix, geo_key FROM {{shared/located_customers}}
