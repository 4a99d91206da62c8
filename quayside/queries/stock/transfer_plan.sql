-- uses: silver_inventory
WITH donors AS (
    SELECT date, product, region, stock_level::BIGINT - warehouse_capacity AS amount,
           sum(amount) OVER (PARTITION BY date, product ORDER BY amount DESC, region) AS reach
    FROM silver_inventory
    WHERE stock_level > warehouse_capacity AND warehouse_capacity >= 0
), receivers AS (
    SELECT date, product, region, -(stock_level::BIGINT) AS amount,
           sum(amount) OVER (PARTITION BY date, product ORDER BY amount DESC, region) AS reach
    FROM silver_inventory
    WHERE stock_level < 0
)
SELECT date, product, d.region AS from_region, r.region AS to_region,
       (least(d.reach, r.reach) - greatest(d.reach - d.amount, r.reach - r.amount))::BIGINT AS units
FROM donors d JOIN receivers r USING (date, product)
WHERE units > 0
