SELECT * FROM customer_orders ORDER BY ALL NULLS LAST LIMIT 10
