-- uses: silver_orders, silver_inventory
SELECT order_id, region, product, order_date, on_time, bool_or(met) OVER (PARTITION BY order_id) AS had_stockout
FROM (
    SELECT *, EXISTS (
        FROM silver_inventory c
        WHERE c.stock_level <= 0 AND c.region = delivery.region AND c.product = delivery.product
          AND c.date BETWEEN delivery.order_date AND delivery.actual_delivery_date
    ) AS met
    FROM silver_orders AS delivery
    WHERE lead_time_days IS NOT NULL
)
