-- uses: gold_obt
SELECT round(1000 * sum(late_orders) / nullif(sum(total_orders), 0)) / 10 AS late_pct,
       round(1000 * count(DISTINCT date) FILTER (stock_level <= 0) / greatest(count(DISTINCT date), 1)) / 10
           AS stockout_date_pct,
       ifnull(round(1000 * sum(on_time_orders) FILTER (stock_level <= 0)
                    / nullif(sum(total_orders) FILTER (stock_level <= 0), 0)) / 10, 0) AS otif_stockout_pct,
       ifnull(round(1000 * sum(on_time_orders) FILTER (stock_level > 0)
                    / nullif(sum(total_orders) FILTER (stock_level > 0), 0)) / 10, 0) AS otif_in_stock_pct
FROM gold_obt
