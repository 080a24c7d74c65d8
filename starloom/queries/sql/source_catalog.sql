WITH records AS (
    SELECT source_name, count(*) FILTER (list_contains(parses_as, data_type)) AS filled
    FROM {{shared/csv_cells}} JOIN {{shared/declared_columns}} USING (source_name, place)
    GROUP BY source_name, file_name, line_no
), sources AS (SELECT source_name, count(*) AS width FROM {{shared/declared_columns}} GROUP BY source_name)
SELECT s.source_name, (SELECT count(*) FROM shop_csv_files f WHERE f.source_name = s.source_name) AS file_count,
       count(filled) AS row_count, count(*) FILTER (filled < width) AS incomplete_rows,
       coalesce(sum(width - filled), 0)::BIGINT AS null_fields
FROM sources s LEFT JOIN records USING (source_name) GROUP BY s.source_name
