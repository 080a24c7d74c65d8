SELECT c.*, NULL::BIGINT AS last_change_id FROM shop_customers c ANTI JOIN shop_customer_changes USING (customer_id)
UNION ALL
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, change_id
FROM shop_customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
