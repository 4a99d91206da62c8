-- uses: orders_upsert AS customer_orders, recounted_inventory AS inventory, gold_totals
SELECT * FROM gold_totals
