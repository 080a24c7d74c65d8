SELECT * FROM shop_order_items WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price) AND NOT isnan(freight_value)
