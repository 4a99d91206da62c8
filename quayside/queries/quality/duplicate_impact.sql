-- uses: silver_orders
WITH with_copies AS (
    SELECT region, count(*) AS orders, ifnull(sum(quantity), 0)::BIGINT AS quantity,
           round(10000 * count(*) FILTER (on_time) / count(*)) / 100 AS otif_pct
    FROM silver_orders
    GROUP BY region
), without_copies AS (
    SELECT region, count(*) AS dedup_orders, ifnull(sum(quantity), 0)::BIGINT AS dedup_quantity,
           round(10000 * count(*) FILTER (on_time) / count(*)) / 100 AS dedup_otif_pct
    FROM (SELECT DISTINCT * FROM silver_orders)
    GROUP BY region
)
SELECT a.*, b.* EXCLUDE (region) FROM with_copies a JOIN without_copies b ON a.region IS NOT DISTINCT FROM b.region
