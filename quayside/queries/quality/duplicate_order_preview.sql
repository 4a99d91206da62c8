-- uses: duplicate_order_rows
SELECT * FROM duplicate_order_rows ORDER BY ALL NULLS LAST LIMIT 10
