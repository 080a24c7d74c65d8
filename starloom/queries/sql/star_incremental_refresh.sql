WITH shop_customers AS {{shared/later_customers}}, shop_orders AS {{shared/later_orders}},
     shop_order_items AS {{shared/later_order_items}}, shop_sellers AS (FROM shop_next_sellers),
     shop_products AS (FROM shop_next_products), shop_geolocation AS (FROM shop_next_geolocation)
SELECT order_id, product_id, category, customer_unique_id, customer_city, customer_state, customer_zip,
       seller_id, seller_city, seller_state, seller_zip, purchase_date, price, freight_value
FROM {{shared/sales_by_person}}
