-- uses: silver_inventory
SELECT s.date, s.region, s.product, s.stock_level, s.warehouse_capacity, 'Q' || quarter(s.date) AS quarter,
       ifnull(sum(o.quantity), 0)::BIGINT AS demand,
       list(o.actual_delivery_date - o.order_date) FILTER (o.actual_delivery_date >= o.order_date) AS leads
FROM silver_inventory s
LEFT JOIN customer_orders o ON o.order_date = s.date AND o.region = s.region AND o.product = s.product
GROUP BY ALL
