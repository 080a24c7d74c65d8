WITH turns AS (
    SELECT * FROM {{shared/account_states}}
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST))::INT AS version_no,
       attributes.*, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE NOT is_deleted
