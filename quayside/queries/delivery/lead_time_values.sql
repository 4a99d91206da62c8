SELECT (actual_delivery_date - order_date)::DOUBLE AS value, 30 AS bins FROM customer_orders
