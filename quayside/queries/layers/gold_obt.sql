-- uses: silver_inventory, silver_production, daily_orders
SELECT s.*, p.* EXCLUDE (date, region, product),
       ifnull(d.total_orders, 0) AS total_orders,
       ifnull(d.total_quantity, 0) AS total_quantity,
       ifnull(d.on_time_orders, 0) AS on_time_orders,
       ifnull(d.late_orders, 0) AS late_orders,
       ifnull(d.undelivered_orders, 0) AS undelivered_orders,
       d.avg_lead_time, d.avg_delay, d.max_delay,
       p.produced_quantity::BIGINT + lag(s.stock_level) OVER site - ifnull(d.total_quantity, 0) AS daily_gap
FROM silver_inventory s
LEFT JOIN silver_production p USING (date, region, product)
LEFT JOIN daily_orders d USING (date, region, product)
WINDOW site AS (PARTITION BY s.region, s.product ORDER BY s.date NULLS LAST)
