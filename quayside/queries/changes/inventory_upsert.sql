-- uses: recounted_inventory AS inventory, silver_inventory
SELECT * FROM silver_inventory
