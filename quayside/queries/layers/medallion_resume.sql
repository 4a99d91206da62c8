-- uses: gold_obt
SELECT date_trunc('month', date)::DATE AS month, region,
       count(*) AS cells,
       count(*) FILTER (stock_level <= 0) AS stockout_cells,
       ifnull(sum(produced_quantity), 0)::BIGINT AS produced_quantity,
       sum(total_orders)::BIGINT AS total_orders,
       sum(on_time_orders)::BIGINT AS on_time_orders
FROM gold_obt
GROUP BY ALL
