-- uses: silver_inventory
SELECT date, product, surplus.region AS overflow_region, shortage.region AS stockout_region,
       surplus.stock_level AS overflow_stock
FROM (FROM silver_inventory WHERE overflow_flag) AS surplus
JOIN (FROM silver_inventory WHERE stockout_flag) AS shortage USING (date, product)
WHERE surplus.region <> shortage.region
