FROM main.shop_order_items ANTI JOIN shop_order_item_changes USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM shop_order_item_changes
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
