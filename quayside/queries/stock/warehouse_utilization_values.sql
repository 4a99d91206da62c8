-- uses: silver_inventory
SELECT warehouse_utilization AS value, 50 AS bins FROM silver_inventory WHERE value >= -0.5 AND value <= 2
