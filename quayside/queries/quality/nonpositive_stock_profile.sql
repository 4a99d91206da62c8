SELECT region, product, count(*) AS days, min(stock_level) AS min_stock
FROM inventory
WHERE stock_level <= 0
GROUP BY ALL
