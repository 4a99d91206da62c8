-- uses: gold_obt
-- Delivery measures for each grouping that a query reports; `level` names the grouping.
SELECT CASE WHEN grouping(region) = 0 THEN 'region' WHEN grouping(product) = 0 THEN 'product'
            WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter' ELSE 'all' END AS level,
       region, product, month, quarter,
       ifnull(sum(total_orders), 0)::BIGINT AS total_orders,
       ifnull(sum(on_time_orders), 0)::BIGINT AS on_time_orders,
       round(10000 * sum(on_time_orders) / sum(total_orders)) / 100 AS otif_pct,
       round(sum(round(100 * avg_delay)) / count(avg_delay))::BIGINT / 100 AS avg_delay
FROM (SELECT *, date_trunc('month', date)::DATE AS month, 'Q' || quarter(date) AS quarter FROM gold_obt)
WHERE total_orders > 0
GROUP BY GROUPING SETS ((), (region), (product), (month), (quarter))
