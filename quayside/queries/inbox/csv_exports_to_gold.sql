-- uses: csv_orders_load AS customer_orders, csv_production_load AS production, csv_inventory_load AS inventory, gold_obt
SELECT * FROM gold_obt
