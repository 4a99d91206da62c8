-- uses: gold_obt
SELECT ifnull(sum(total_orders), 0)::BIGINT AS total_orders,
       ifnull(sum(undelivered_orders), 0)::BIGINT AS undelivered_orders,
       round(1000 * sum(undelivered_orders) / nullif(sum(total_orders), 0)) / 10 AS undelivered_pct,
       count(*) FILTER (stock_level < 0) AS negative_stock_cells
FROM gold_obt
