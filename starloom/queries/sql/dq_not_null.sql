SELECT *, concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(order_item_id IS NULL, 'order_item_id', NULL))
          AS null_columns
FROM shop_order_items WHERE order_id IS NULL OR order_item_id IS NULL
