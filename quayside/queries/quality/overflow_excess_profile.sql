SELECT region, product, count(*) AS days, max(stock_level::BIGINT - warehouse_capacity) AS max_excess
FROM inventory
WHERE stock_level > warehouse_capacity
GROUP BY ALL
