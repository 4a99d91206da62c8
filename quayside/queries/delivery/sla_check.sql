SELECT shortest::INTEGER AS min_sla_days, longest::INTEGER AS max_sla_days,
       promised / 10 AS avg_sla_days, taken / 10 AS avg_lead_time, (taken - promised) / 10 AS gap_days
FROM (
    SELECT min(requested_delivery_date - order_date) AS shortest,
           max(requested_delivery_date - order_date) AS longest,
           round(10 * sum(requested_delivery_date - order_date) / count(requested_delivery_date))::BIGINT AS promised,
           round(10 * sum(actual_delivery_date - order_date) / count(*))::BIGINT AS taken
    FROM customer_orders
    WHERE actual_delivery_date IS NOT NULL
)
