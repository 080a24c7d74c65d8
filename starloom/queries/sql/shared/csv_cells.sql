-- Every field of every record, parsed as each of the declared types.
WITH cells AS (
    SELECT r.file_name, r.source_name, r.line_no, h.fields AS header,
           generate_subscripts(r.fields, 1) AS place, unnest(r.fields) AS field
    FROM {{shared/csv_lines}} r JOIN {{shared/csv_lines}} h ON r.file_name = h.file_name AND h.line_no = 1
    WHERE r.line_no > 1
)
SELECT file_name, source_name, line_no, header, place, header[place] AS heading, nullif(field, '') AS as_text,
       if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS INT), NULL) AS as_int,
       if(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?|NaN'), try_cast(field AS DOUBLE), NULL) AS as_number,
       if(field = trim(field), try_strptime(field, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS as_time,
       [if(as_text IS NULL, '', 'VARCHAR'), if(as_int IS NULL, '', 'INTEGER'), if(as_number IS NULL, '', 'FLOAT'),
        if(as_number IS NULL, '', 'DOUBLE'), if(as_time IS NULL, '', 'TIMESTAMP')] AS parses_as
FROM cells
