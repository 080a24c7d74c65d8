WITH split AS (SELECT file_name, source_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM shop_csv_files),
numbered AS (SELECT file_name, source_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
bare AS (SELECT *, if(line_no = 1, ltrim(line, chr(65279)), line) AS content FROM numbered)
SELECT file_name, source_name, line_no, line,
       [if(f LIKE ',"%"', replace(f[3:-2], '""', '"'), f[2:])
        FOR f IN regexp_extract_all(',' || content, ',("([^"]|"")*"|[^,]*)') IF content <> ''] AS fields
FROM bare WHERE line_no = 1 OR line <> ''
