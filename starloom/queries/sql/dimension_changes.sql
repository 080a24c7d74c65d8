WITH earlier AS {{shared/all_members}}, later AS (
    WITH shop_customers AS {{shared/later_customers}}, shop_orders AS {{shared/later_orders}},
         shop_order_items AS {{shared/later_order_items}}, shop_sellers AS (FROM shop_next_sellers),
         shop_products AS (FROM shop_next_products), shop_geolocation AS (FROM shop_next_geolocation)
    FROM {{shared/all_members}}
)
SELECT dimension_name, 'removed' AS change_kind, * EXCLUDE (dimension_name) FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT dimension_name, 'added', * EXCLUDE (dimension_name) FROM (FROM later EXCEPT FROM earlier)
