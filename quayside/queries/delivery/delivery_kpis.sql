-- uses: gold_obt, otif_groups
WITH rates AS (
    SELECT level, product, quarter, round(1000 * on_time_orders / nullif(total_orders, 0))::BIGINT AS tenths
    FROM otif_groups
), figures AS (
    SELECT max(tenths) FILTER (level = 'all') AS overall,
           ifnull(max(tenths) FILTER (quarter = 'Q3'), 0) AS third_quarter,
           first(product ORDER BY tenths, product) FILTER (level = 'product') AS worst_product,
           min(tenths) FILTER (level = 'product') AS worst
    FROM rates
)
SELECT overall / 10 AS otif_pct,
       (SELECT round(sum(500 + round(100 * avg_delay)) / (10 * count(avg_delay)))::BIGINT / 10 FROM gold_obt)
           AS lead_time_days,
       third_quarter / 10 AS q3_otif_pct,
       (third_quarter - overall) / 10 AS q3_delta,
       worst_product,
       worst / 10 AS worst_otif_pct
FROM figures
