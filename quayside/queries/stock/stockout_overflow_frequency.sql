-- uses: silver_inventory
SELECT region, product, count(*) AS days,
       count(*) FILTER (stockout_flag) AS stockout_days, round(10000 * stockout_days / count(*)) / 100 AS stockout_pct,
       count(*) FILTER (overflow_flag) AS overflow_days, round(10000 * overflow_days / count(*)) / 100 AS overflow_pct
FROM silver_inventory
GROUP BY region, product
