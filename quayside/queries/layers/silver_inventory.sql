SELECT DISTINCT ON (date, region, product)
       date, region, product, stock_level, warehouse_capacity,
       stock_level <= 0 AS stockout_flag,
       stock_level > warehouse_capacity AS overflow_flag,
       stock_level / nullif(warehouse_capacity, 0) AS warehouse_utilization
FROM inventory
ORDER BY stock_level NULLS LAST, warehouse_capacity NULLS LAST
