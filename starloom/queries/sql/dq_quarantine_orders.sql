SELECT *, failed_checks <> '' AS quarantined
FROM (
    SELECT *, concat_ws(',',
        if(order_id IS NULL, 'not_null', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'unique_key', NULL),
        if(customer_id IS NOT NULL AND NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id),
           'references', NULL),
        if(order_status NOT IN {{shared/accepted_statuses}},
           'accepted_values', NULL)) AS failed_checks
    FROM shop_orders o
)
