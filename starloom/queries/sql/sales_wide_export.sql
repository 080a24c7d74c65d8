SELECT order_id, year, month, product_id, category,
       customer_unique_id, customer_state, c.latitude AS customer_latitude, c.longitude AS customer_longitude,
       seller_id, seller_state, s.latitude AS seller_latitude, s.longitude AS seller_longitude,
       price + freight_value AS line_total
FROM {{shared/sales_by_address}}
LEFT JOIN {{dim_geolocation}} c ON customer_zip = c.zip_prefix
LEFT JOIN {{dim_geolocation}} s ON seller_zip = s.zip_prefix
