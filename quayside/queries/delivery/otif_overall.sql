-- uses: gold_obt, otif_groups
SELECT total_orders, on_time_orders, otif_pct, avg_delay,
       (SELECT quantile_cont(avg_delay, 0.5) FROM gold_obt) AS cell_avg_delay_p50,
       (SELECT quantile_cont(avg_delay, 0.9) FROM gold_obt) AS cell_avg_delay_p90
FROM otif_groups
WHERE level = 'all'
