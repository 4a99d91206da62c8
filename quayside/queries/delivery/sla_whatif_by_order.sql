SELECT region, sla_days, count(*) AS total_orders,
       count(*) FILTER (actual_delivery_date <= order_date + sla_days) AS on_time_orders,
       round(1000 * on_time_orders / total_orders) / 10 AS otif_pct
FROM (SELECT *, unnest([5, 6, 7, 8, 10]) AS sla_days FROM customer_orders)
GROUP BY region, sla_days
