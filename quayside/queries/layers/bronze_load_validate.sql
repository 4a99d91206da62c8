WITH order_report AS (
    SELECT count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS "nulls_per_column.\0",
           (SELECT count(*) FROM (SELECT 1 FROM customer_orders GROUP BY order_id HAVING count(*) > 1))
               AS duplicate_primary_keys
    FROM customer_orders
), production_report AS (
    SELECT count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS "nulls_per_column.\0",
           (SELECT count(*) FROM (SELECT 1 FROM production GROUP BY date, plant, product HAVING count(*) > 1))
               AS duplicate_primary_keys,
           count(*) FILTER (produced_quantity > production_capacity) AS over_capacity_records
    FROM production
), inventory_report AS (
    SELECT count(*) AS total_rows,
           count(*) - count(COLUMNS(*)) AS "nulls_per_column.\0",
           (SELECT count(*) FROM (SELECT 1 FROM inventory GROUP BY date, region, product HAVING count(*) > 1))
               AS duplicate_primary_keys,
           count(*) FILTER (stock_level <= 0) AS negative_stock_records,
           count(*) FILTER (stock_level > warehouse_capacity) AS overflow_records
    FROM inventory
)
SELECT 'orders' AS table_name, * FROM (UNPIVOT order_report ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'production', * FROM (UNPIVOT production_report ON COLUMNS(*))
UNION ALL SELECT 'inventory', * FROM (UNPIVOT inventory_report ON COLUMNS(*))
