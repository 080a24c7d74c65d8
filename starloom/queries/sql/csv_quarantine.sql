WITH bad_values AS (
    SELECT file_name, line_no, arg_min(heading, c.place) AS heading
    FROM {{shared/csv_cells}} c
    JOIN {{shared/declared_columns}} d ON c.source_name = d.source_name AND c.heading = d.column_name
    WHERE as_text IS NOT NULL AND NOT list_contains(parses_as, data_type)
    GROUP BY file_name, line_no
)
SELECT r.file_name, r.line_no,
       CASE WHEN len(r.fields) < len(h.fields) THEN 'too_few_fields'
            WHEN len(r.fields) > len(h.fields) THEN 'too_many_fields'
            WHEN b.heading IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', b.heading, NULL) AS column_name, r.line AS raw_line
FROM {{shared/csv_lines}} r
JOIN {{shared/csv_lines}} h ON r.file_name = h.file_name AND h.line_no = 1
LEFT JOIN bad_values b ON r.file_name = b.file_name AND r.line_no = b.line_no
WHERE reason IS NOT NULL AND r.source_name IN (SELECT source_name FROM {{shared/declared_columns}})
