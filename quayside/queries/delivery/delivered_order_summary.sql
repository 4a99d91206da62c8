-- uses: silver_orders
SELECT count(actual_delivery_date) AS delivered_orders,
       count(*) FILTER (on_time) AS on_time_orders,
       round(1000 * on_time_orders / nullif(count(on_time), 0)) / 10 AS on_time_pct,
       round(10 * sum(lead_time_days) / count(lead_time_days))::BIGINT / 10 AS avg_lead_time,
       round(10 * sum(delay_days) / count(delay_days))::BIGINT / 10 AS avg_delay
FROM silver_orders
