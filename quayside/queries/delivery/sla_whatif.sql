-- uses: gold_obt
SELECT sla_days,
       ifnull(sum(late_orders) FILTER (avg_delay <= sla_days - 5), 0)::BIGINT AS recovered_orders,
       round(1000 * (sum(on_time_orders) + recovered_orders) / sum(total_orders)) / 10 AS otif_pct
FROM (VALUES (5), (6), (7), (8), (10)) AS promises(sla_days)
LEFT JOIN gold_obt ON total_orders > 0
GROUP BY sla_days
