-- uses: csv_lines, csv_values
WITH checks AS (
    SELECT file_id,
           count(DISTINCT line_number) FILTER (line_number > 0 AND NOT readable) AS bad_lines,
           min(line_number) FILTER (line_number > 0 AND NOT readable) AS first_bad_line
    FROM csv_values
    GROUP BY file_id
    HAVING bool_and(place IS NOT NULL)
)
SELECT file_id, dataset,
       CASE WHEN bad_lines IS NULL THEN 'bad_header' WHEN bad_lines > 0 THEN 'bad_lines' ELSE 'accepted' END AS status,
       (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id AND line_number > 0) AS data_lines,
       bad_lines, first_bad_line
FROM export_files f
LEFT JOIN checks USING (file_id)
