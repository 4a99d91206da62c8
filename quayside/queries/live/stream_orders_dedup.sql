-- uses: silver_orders
SELECT DISTINCT * FROM silver_orders
