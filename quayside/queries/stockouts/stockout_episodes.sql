-- uses: silver_inventory
WITH episodes AS (
    SELECT region, product, min(date) AS start_date, max(date) AS end_date,
           count(*)::INTEGER AS days, min(stock_level) AS min_stock
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY region, product ORDER BY date))::INTEGER AS run
        FROM silver_inventory
        WHERE stock_level <= 0
    )
    GROUP BY region, product, run
)
SELECT e.*, count(o.order_id) AS orders_hit
FROM episodes e
LEFT JOIN (FROM customer_orders WHERE order_date <= actual_delivery_date) AS o
       ON o.region = e.region AND o.product = e.product
      AND o.order_date <= e.end_date AND o.actual_delivery_date >= e.start_date
GROUP BY ALL
