WITH shop_order_items AS {{shared/later_order_items}}, latest AS (
    SELECT order_id, order_item_id, first(change_id ORDER BY changed_at DESC, change_id DESC) AS last_change_id
    FROM shop_order_item_changes GROUP BY ALL
)
SELECT order_id, order_item_id, product_id, category, customer_unique_id, seller_id, purchase_date, price,
       freight_value, last_change_id
FROM {{shared/sales_by_person}} LEFT JOIN latest USING (order_id, order_item_id)
