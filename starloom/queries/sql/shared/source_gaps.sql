SELECT substr(table_name, 6) AS source_name, column_name, count(is_row) AS n,
       n - count(if(number IS NULL, text, value::VARCHAR)) AS missing, missing / greatest(n, 1) AS share,
       avg(value) AS mean
FROM {{shared/cells}} GROUP BY table_name, column_name
