-- uses: silver_inventory
SELECT s.date, s.region, s.product, s.stock_level,
       count(o.order_id) AS open_orders,
       ifnull(sum(o.quantity), 0)::BIGINT AS open_quantity,
       count(o.order_id) FILTER (o.requested_delivery_date <= s.date) AS overdue_orders,
       count(o.order_id) FILTER (o.actual_delivery_date IS NULL) AS undelivered_orders,
       (s.date - min(o.order_date))::INTEGER AS oldest_open_days
FROM silver_inventory s
LEFT JOIN customer_orders o ON o.region = s.region AND o.product = s.product
     AND o.order_date <= s.date AND s.date < ifnull(o.actual_delivery_date, DATE 'infinity')
GROUP BY s.date, s.region, s.product, s.stock_level
