SELECT (actual_delivery_date - requested_delivery_date)::DOUBLE AS value, 40 AS bins FROM customer_orders
