-- uses: otif_groups
SELECT month, total_orders, on_time_orders, otif_pct, avg_delay FROM otif_groups WHERE level = 'month'
