SELECT *, price + freight_value AS amount,
       try_cast(price::VARCHAR AS DECIMAL(28, 2)) + try_cast(freight_value::VARCHAR AS DECIMAL(28, 2)) AS exact_amount
FROM shop_order_items WHERE isfinite(price) AND isfinite(freight_value)
