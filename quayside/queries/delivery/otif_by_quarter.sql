-- uses: otif_groups
SELECT *, otif_pct < overall_otif_pct AS below_overall
FROM (
    SELECT quarter, total_orders, otif_pct, (SELECT otif_pct FROM otif_groups WHERE level = 'all') AS overall_otif_pct
    FROM otif_groups
    WHERE level = 'quarter'
)
