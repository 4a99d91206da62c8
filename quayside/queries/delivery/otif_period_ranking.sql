-- uses: cell_periods
SELECT granularity, period, tenths / 10 AS otif_pct,
       sum(tenths) OVER kind / (10 * count(*) OVER kind) AS mean_otif_pct,
       tenths < avg(tenths) OVER kind AS below_mean,
       (row_number() OVER (PARTITION BY granularity ORDER BY tenths, period))::INTEGER AS worst_rank
FROM (
    SELECT granularity, period, round(1000 * sum(on_time_orders) / sum(total_orders)) AS tenths
    FROM cell_periods
    WHERE total_orders > 0
    GROUP BY ALL
)
WINDOW kind AS (PARTITION BY granularity)
