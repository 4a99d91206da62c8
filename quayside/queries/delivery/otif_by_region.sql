-- uses: otif_groups
SELECT region, total_orders, on_time_orders, otif_pct, avg_delay,
       otif_pct < (SELECT otif_pct FROM otif_groups WHERE level = 'all') AS below_overall,
       min(otif_pct) OVER () AS min_otif_pct,
       max(otif_pct) OVER () AS max_otif_pct
FROM otif_groups
WHERE level = 'region'
