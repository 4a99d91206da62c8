-- uses: imbalance_pairs
SELECT product, overflow_region, count(DISTINCT date) AS days,
       round(sum(overflow_stock) / count(*))::BIGINT AS avg_overflow_stock
FROM imbalance_pairs
GROUP BY ALL
