WITH declared AS (
    SELECT source_name, list(column_name ORDER BY place) AS names FROM {{shared/declared_columns}} GROUP BY source_name
), files AS (
    SELECT file_name, source_name, arg_min(fields, line_no) AS header, count(*) - 1 AS record_count
    FROM {{shared/csv_lines}} GROUP BY file_name, source_name
)
SELECT file_name, source_name,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(header, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(names, n)], ','), '') AS extra_columns,
       header[1:len(names)] = names AS position_safe, record_count
FROM files JOIN declared USING (source_name)
