SELECT DISTINCT product_id, product_category_name FROM shop_products
