SELECT * FROM customer_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
