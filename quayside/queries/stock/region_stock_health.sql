-- uses: silver_inventory
SELECT region,
       round(1000 * count(*) FILTER (stockout_flag) / count(*)) / 10 AS stockout_pct,
       round(1000 * count(*) FILTER (overflow_flag) / count(*)) / 10 AS overflow_pct,
       round(sum(stock_level) / count(stock_level))::BIGINT AS avg_stock,
       count(DISTINCT date) FILTER (stockout_flag) AS stockout_dates
FROM silver_inventory
GROUP BY region
