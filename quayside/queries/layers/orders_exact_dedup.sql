SELECT DISTINCT * FROM customer_orders
