-- uses: orders_upsert AS customer_orders, recounted_inventory AS inventory, gold_obt
SELECT * FROM gold_obt
