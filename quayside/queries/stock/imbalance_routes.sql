-- uses: imbalance_pairs
SELECT *, avg(days) OVER () AS mean_days, avg(avg_overflow_stock) OVER () AS mean_stock
FROM (
    SELECT product, overflow_region, stockout_region, overflow_region || ' -> ' || stockout_region AS route,
           count(*) AS days, round(sum(overflow_stock) / count(*))::BIGINT AS avg_overflow_stock
    FROM imbalance_pairs
    GROUP BY ALL
)
