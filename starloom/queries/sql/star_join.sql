SELECT order_id, year, category, price, freight_value FROM {{shared/sales_by_address}}
