SELECT * FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at)
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
