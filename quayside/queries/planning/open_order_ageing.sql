WITH limits AS (
    SELECT region, product, list_sort(list(actual_delivery_date - order_date)) AS leads,
           leads[(50 * len(leads) + 99) // 100]::INTEGER AS usual_lead_days,
           leads[(95 * len(leads) + 99) // 100]::INTEGER AS limit_days
    FROM customer_orders WHERE actual_delivery_date >= order_date GROUP BY region, product
)
SELECT order_id, region, product, order_date, quantity,
       (DATE '2025-01-05' - order_date)::INTEGER AS age_days, usual_lead_days, limit_days,
       CASE WHEN EXISTS (FROM customer_orders d WHERE d.order_id = o.order_id AND d.order_date = o.order_date
                         AND d.actual_delivery_date IS NOT NULL) THEN 'delivered'
            WHEN limit_days IS NULL THEN 'unknown'
            WHEN age_days <= limit_days THEN 'in_transit'
            ELSE 'probably_lost' END AS status
FROM customer_orders o LEFT JOIN limits USING (region, product)
WHERE actual_delivery_date IS NULL
