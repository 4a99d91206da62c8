-- uses: cell_periods
WITH rates AS (
    SELECT granularity, period,
           round(1000 * sum(stockout_flag::INTEGER) / count(stockout_flag)) / 10 AS stockout_pct,
           round(sum(round(100 * avg_delay)) / count(avg_delay))::BIGINT / 100 AS avg_delay
    FROM cell_periods
    GROUP BY granularity, period
), peaks AS (
    SELECT granularity, first(period ORDER BY stockout_pct DESC, period) AS peak
    FROM rates
    WHERE stockout_pct IS NOT NULL
    GROUP BY granularity
)
SELECT rates.*, period IS NOT DISTINCT FROM peak AS is_peak FROM rates LEFT JOIN peaks USING (granularity)
