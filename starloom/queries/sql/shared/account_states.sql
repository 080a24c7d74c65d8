-- The exported state has no changed_at, and a deleted account has no attributes.
SELECT customer_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted,
       struct_pack(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS attributes
FROM shop_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) = 1
UNION ALL
SELECT customer_id, changed_at, is_deleted,
       if(is_deleted, NULL, struct_pack(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
FROM shop_customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
