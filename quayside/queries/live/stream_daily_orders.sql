-- uses: daily_orders
SELECT * FROM daily_orders
