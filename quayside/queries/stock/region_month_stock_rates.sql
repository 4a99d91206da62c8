-- uses: silver_inventory
SELECT region, strftime(date, '%Y-%m') AS month,
       round(1000 * sum(stockout_flag::INTEGER) / count(stockout_flag)) / 10 AS stockout_pct,
       round(1000 * sum(overflow_flag::INTEGER) / count(overflow_flag)) / 10 AS overflow_pct
FROM silver_inventory
GROUP BY ALL
