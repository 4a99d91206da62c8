-- uses: accepted_csv_records
SELECT file_id, record['date']::DATE AS date, record['region'] AS region, record['product'] AS product,
       record['stock_level']::INTEGER AS stock_level,
       record['warehouse_capacity']::INTEGER AS warehouse_capacity
FROM accepted_csv_records
WHERE dataset = 'inventory'
