SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'orders', 'region', region FROM customer_orders
    UNION ALL SELECT 'orders', 'product', product FROM customer_orders
    UNION ALL SELECT 'production', 'plant', plant FROM production
    UNION ALL SELECT 'production', 'region', region FROM production
    UNION ALL SELECT 'production', 'product', product FROM production
    UNION ALL SELECT 'inventory', 'region', region FROM inventory
    UNION ALL SELECT 'inventory', 'product', product FROM inventory
) AS codes(table_name, column_name, value)
GROUP BY ALL
