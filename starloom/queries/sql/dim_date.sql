SELECT DISTINCT purchase_date, year, month(purchase_date)::INT AS month, day(purchase_date)::INT AS day,
       quarter(purchase_date)::INT AS quarter, strftime(purchase_date, '%Y%m%d')::BIGINT AS date_key
FROM {{shared/dated_orders}}
