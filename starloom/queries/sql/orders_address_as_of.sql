SELECT order_id, o.customer_id, order_purchase_timestamp, attributes.*,
       CASE WHEN s.customer_id IS NULL THEN 'unknown' WHEN changed_at IS NULL THEN 'export'
            WHEN is_deleted THEN 'deleted' ELSE 'change' END AS address_source
FROM (SELECT *, row_number() OVER () AS row_no FROM shop_orders) o
LEFT JOIN {{shared/account_states}} s
       ON o.customer_id = s.customer_id AND (changed_at IS NULL OR changed_at <= order_purchase_timestamp)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC NULLS LAST) = 1
