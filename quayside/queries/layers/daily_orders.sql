-- uses: silver_orders
SELECT order_date AS date, region, product,
       count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) FILTER (delay_days <= 0) AS on_time_orders,
       count(*) FILTER (delay_days > 0) AS late_orders,
       count(*) - count(actual_delivery_date) AS undelivered_orders,
       round(100 * sum(lead_time_days) / count(lead_time_days))::BIGINT / 100 AS avg_lead_time,
       round(100 * sum(delay_days) / count(delay_days))::BIGINT / 100 AS avg_delay,
       max(delay_days) AS max_delay
FROM silver_orders
GROUP BY ALL
