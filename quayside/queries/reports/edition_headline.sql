-- uses: undelivered_overview, delivery_kpis, sla_check, stock_placement_kpis, stockout_free_otif
SELECT u.total_orders, u.undelivered_orders, u.negative_stock_cells, d.otif_pct, d.worst_product, s.avg_lead_time,
       p.imbalance_days, p.avg_overflow_stock, f.exposed_orders, f.potential_pct, choices.*
FROM undelivered_overview u, delivery_kpis d, sla_check s, stock_placement_kpis p, stockout_free_otif f, (
    SELECT count(DISTINCT region) AS regions, count(DISTINCT product) AS products,
           min(date) AS min_date, max(date) AS max_date
    FROM inventory
) choices
