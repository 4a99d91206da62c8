-- uses: otif_groups
SELECT product, total_orders, on_time_orders, otif_pct, avg_delay FROM otif_groups WHERE level = 'product'
