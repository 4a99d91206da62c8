-- uses: order_stockout_exposure
SELECT had_stockout, count(*) AS orders,
       round(1000 * count(*) / (SELECT count(*) FROM order_stockout_exposure)) / 10 AS share_pct,
       round(1000 * count(*) FILTER (on_time) / count(*)) / 10 AS otif_pct
FROM order_stockout_exposure
GROUP BY had_stockout
