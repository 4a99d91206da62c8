-- uses: order_stockout_exposure, silver_inventory
WITH flagged AS (
    SELECT 'cycle' AS method, count(*) AS flagged_orders, count(*) FILTER (on_time) AS punctual
    FROM order_stockout_exposure
    WHERE had_stockout
    UNION ALL
    SELECT 'same_day', count(*), count(*) FILTER (on_time)
    FROM order_stockout_exposure JOIN silver_inventory USING (region, product)
    WHERE date = order_date AND stock_level <= 0
)
SELECT method, flagged_orders,
       round(1000 * flagged_orders / (SELECT nullif(count(*), 0) FROM order_stockout_exposure)) / 10 AS flagged_pct,
       round(1000 * punctual / nullif(flagged_orders, 0)) / 10 AS otif_pct
FROM flagged
