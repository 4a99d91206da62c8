-- uses: silver_inventory
WITH sites AS (
    SELECT DISTINCT region, product FROM inventory
), region_pairs AS (
    SELECT product, a.region AS region_a, b.region AS region_b
    FROM sites a JOIN sites b USING (product)
    WHERE a.region > b.region
), shared AS (
    SELECT product, a.region AS region_a, b.region AS region_b, count(*) AS days,
           IF(count(DISTINCT a.stock_level) > 1 AND count(DISTINCT b.stock_level) > 1,
              corr(a.stock_level, b.stock_level), NULL) AS r
    FROM silver_inventory a JOIN silver_inventory b USING (date, product)
    WHERE a.region > b.region AND a.stock_level IS NOT NULL AND b.stock_level IS NOT NULL
    GROUP BY ALL
)
SELECT product, region_a, region_b, ifnull(days, 0) AS shared_days,
       round(100 * (r + 1e-12 * sign(r)))::BIGINT / 100 AS correlation
FROM region_pairs
LEFT JOIN shared USING (product, region_a, region_b)
