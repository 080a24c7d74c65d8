SELECT * FROM {{shared/sales_by_person}}
WHERE own_city IS NOT DISTINCT FROM customer_city
  AND own_state IS NOT DISTINCT FROM customer_state
  AND own_zip IS NOT DISTINCT FROM customer_zip
