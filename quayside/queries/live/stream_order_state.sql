SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id,
       count(*) OVER (PARTITION BY order_id) AS updates,
       actual_delivery_date IS NOT NULL AS delivered,
       actual_delivery_date <= requested_delivery_date AS on_time
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
