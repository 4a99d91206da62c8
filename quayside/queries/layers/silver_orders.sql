SELECT *,
       (actual_delivery_date - order_date)::INTEGER AS lead_time_days,
       (actual_delivery_date - requested_delivery_date)::INTEGER AS delay_days,
       actual_delivery_date <= requested_delivery_date AS on_time
FROM customer_orders
