WITH records AS (SELECT file_name, count(*) AS record_count FROM {{shared/csv_lines}} WHERE line_no > 1 GROUP BY ALL)
SELECT file_name, source_name, min(file_name) OVER (PARTITION BY source_name, csv_text) AS original_name, record_count
FROM shop_csv_files JOIN records USING (file_name)
QUALIFY file_name <> original_name
