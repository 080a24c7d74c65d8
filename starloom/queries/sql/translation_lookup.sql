SELECT product_id, product_category_name, product_category_name_english
FROM shop_products LEFT JOIN shop_translation USING (product_category_name)
