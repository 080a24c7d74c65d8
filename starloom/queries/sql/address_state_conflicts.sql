WITH states AS (
    SELECT geolocation_zip_code_prefix AS customer_zip_code_prefix,
           upper(trim(geolocation_state, ' ')) AS expected_state
    FROM shop_geolocation WHERE expected_state <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY count(*) DESC, expected_state) = 1
)
SELECT customer_id, customer_zip_code_prefix, customer_state, expected_state,
       CASE upper(trim(coalesce(customer_state, ''), ' '))
            WHEN '' THEN 'missing' WHEN expected_state THEN 'spelling' ELSE 'other_state' END AS problem
FROM shop_customers JOIN states USING (customer_zip_code_prefix)
WHERE customer_state IS DISTINCT FROM expected_state
