-- uses: imbalance_pairs, region_stock_health
WITH worst AS (
    SELECT * FROM region_stock_health WHERE stockout_dates > 0 ORDER BY stockout_dates DESC, region LIMIT 1
)
SELECT ifnull((SELECT region FROM worst), '-') AS worst_region,
       ifnull((SELECT stockout_dates FROM worst), 0) AS worst_region_days,
       count(DISTINCT date) AS imbalance_days,
       ifnull(trunc(sum(overflow_stock) / count(*)), 0)::BIGINT AS avg_overflow_stock
FROM imbalance_pairs
