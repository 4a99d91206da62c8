-- uses: cell_periods
SELECT product, granularity, period,
       round(1000 * sum(stockout_flag::INTEGER) / count(stockout_flag)) / 10 AS stockout_pct
FROM cell_periods
GROUP BY ALL
