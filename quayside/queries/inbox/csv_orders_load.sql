-- uses: accepted_csv_records
SELECT file_id, record['order_id']::BIGINT AS order_id, record['region'] AS region, record['product'] AS product,
       record['order_date']::DATE AS order_date,
       record['requested_delivery_date']::DATE AS requested_delivery_date,
       record['actual_delivery_date']::DATE AS actual_delivery_date,
       record['quantity']::INTEGER AS quantity
FROM accepted_csv_records
WHERE dataset = 'orders'
