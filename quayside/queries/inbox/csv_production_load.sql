-- uses: accepted_csv_records
SELECT file_id, record['date']::DATE AS date, record['plant'] AS plant,
       record['region'] AS region, record['product'] AS product,
       record['produced_quantity']::INTEGER AS produced_quantity,
       record['production_capacity']::INTEGER AS production_capacity
FROM accepted_csv_records
WHERE dataset = 'production'
