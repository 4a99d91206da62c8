WITH files AS (
    SELECT file_id, dataset,
           [line FOR line IN string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) IF line <> ''] AS lines
    FROM export_files
), numbered AS (
    SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_number FROM files
)
SELECT file_id, dataset, line_number,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
           nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
       ] END AS fields
FROM numbered
