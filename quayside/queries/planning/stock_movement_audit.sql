-- uses: silver_inventory, silver_production
WITH counts AS (
    SELECT date, region, product, lag(date) OVER site AS previous_date, lag(stock_level) OVER site AS previous_stock,
           stock_level
    FROM silver_inventory WHERE stock_level IS NOT NULL
    WINDOW site AS (PARTITION BY region, product ORDER BY date)
), supplied AS (
    SELECT c.*, sum(p.produced_quantity)::BIGINT AS produced
    FROM counts c JOIN silver_production p
         ON p.region = c.region AND p.product = c.product AND p.date > c.previous_date AND p.date <= c.date
    GROUP BY c.date, c.region, c.product, c.previous_date, c.previous_stock, c.stock_level
    HAVING count(p.produced_quantity) = c.date - c.previous_date
), moved AS (
    SELECT c.*, ifnull(sum(o.quantity), 0)::BIGINT AS demand
    FROM supplied c LEFT JOIN customer_orders o
         ON o.region = c.region AND o.product = c.product AND o.order_date > c.previous_date AND o.order_date <= c.date
    GROUP BY ALL
), compared AS (
    SELECT * EXCLUDE (stock_level), previous_stock + produced - demand AS expected_stock, stock_level,
           stock_level - expected_stock AS difference
    FROM moved
)
SELECT *, row_number() OVER (PARTITION BY region, product ORDER BY abs(difference) DESC, date)::INTEGER AS site_rank
FROM compared WHERE difference <> 0
