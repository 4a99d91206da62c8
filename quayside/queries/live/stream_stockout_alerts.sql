-- uses: silver_inventory
SELECT region, product, date, IF(stockout_flag, 'stockout', 'recovered') AS alert, stock_level
FROM silver_inventory
WHERE stock_level IS NOT NULL
QUALIFY stockout_flag <> lag(stockout_flag, 1, false) OVER (PARTITION BY region, product ORDER BY date)
