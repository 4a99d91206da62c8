-- uses: duplicate_order_classes
SELECT * FROM customer_orders WHERE order_id IN (SELECT order_id FROM duplicate_order_classes WHERE kind = 'divergent')
