-- uses: silver_orders
SELECT region, product, len(days) AS delivered_orders,
       days[(50 * len(days) + 99) // 100] AS sla_days_50,
       days[(90 * len(days) + 99) // 100] AS sla_days_90,
       days[(95 * len(days) + 99) // 100] AS sla_days_95
FROM (
    SELECT region, product, list(lead_time_days ORDER BY lead_time_days) AS days
    FROM silver_orders
    WHERE region IS NOT NULL AND product IS NOT NULL AND actual_delivery_date IS NOT NULL
    GROUP BY ALL
)
