-- uses: gold_obt
SELECT date_trunc('month', date)::DATE AS month, region, count(*) AS cells,
       ifnull(sum(stock_level), 0)::BIGINT AS stock_level,
       sum(total_orders)::BIGINT AS total_orders,
       sum(on_time_orders)::BIGINT AS on_time_orders,
       ifnull(sum(daily_gap), 0)::BIGINT AS daily_gap
FROM gold_obt GROUP BY 1, 2
