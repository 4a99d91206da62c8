WITH judged AS (
    SELECT order_id, quantity, CASE
        WHEN o.region IS NULL OR o.product IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM inventory i WHERE i.region = o.region AND i.product = o.product) THEN 'unknown_site'
        WHEN NOT EXISTS (FROM inventory i WHERE i.region = o.region AND i.product = o.product AND i.date = o.order_date)
            THEN 'no_stock_row'
        ELSE 'matched'
    END AS outcome
    FROM customer_orders o
)
SELECT outcome, count(order_id) AS orders, ifnull(sum(quantity), 0)::BIGINT AS quantity
FROM (VALUES ('null_key'), ('unknown_site'), ('no_stock_row'), ('matched')) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
