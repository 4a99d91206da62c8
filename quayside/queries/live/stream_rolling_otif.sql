-- uses: silver_orders
SELECT window_start, region, count(*) AS total_orders, count(*) FILTER (on_time) AS on_time_orders,
       round(1000 * on_time_orders / total_orders) / 10 AS otif_pct
FROM (SELECT region, on_time, order_date - unnest(range(28))::INTEGER AS window_start FROM silver_orders)
WHERE isodow(window_start) = 1
GROUP BY window_start, region
