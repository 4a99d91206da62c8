-- uses: silver_production, silver_inventory
SELECT *, rows_before - rows_after AS rows_removed
FROM (
    SELECT 'orders' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM customer_orders
    UNION ALL SELECT 'production', count(*), (SELECT count(*) FROM silver_production) FROM production
    UNION ALL SELECT 'inventory', count(*), (SELECT count(*) FROM silver_inventory) FROM inventory
)
