-- uses: gold_totals, refreshed_gold_totals
SELECT unnest(['build', 'rerun']) AS stage, * FROM gold_totals
UNION ALL
SELECT unnest(['refresh', 'cleanup']), * FROM refreshed_gold_totals
