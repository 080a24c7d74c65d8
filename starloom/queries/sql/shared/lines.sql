SELECT * FROM {{shared/priced_items}} JOIN {{shared/dated_orders}} USING (order_id)
