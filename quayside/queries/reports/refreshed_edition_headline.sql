-- uses: orders_upsert AS customer_orders, recounted_inventory AS inventory, edition_headline
SELECT * FROM edition_headline
