-- uses: csv_values, csv_file_validation
SELECT file_id, dataset, map_from_entries(list((name, text))) AS record
FROM csv_values
JOIN csv_file_validation USING (file_id)
WHERE status = 'accepted' AND line_number > 0
GROUP BY file_id, dataset, line_number
