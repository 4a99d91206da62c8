SELECT DISTINCT date, product, surplus.region AS overflow_region, shortage.region AS stockout_region
FROM (SELECT DISTINCT date, region, product FROM inventory WHERE stock_level > warehouse_capacity) AS surplus
JOIN (SELECT DISTINCT date, region, product FROM inventory WHERE stock_level <= 0) AS shortage USING (date, product)
WHERE surplus.region <> shortage.region
