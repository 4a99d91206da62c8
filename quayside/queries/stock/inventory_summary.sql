-- uses: silver_inventory
-- Ratios are summed as 128-bit integers in units of 1e-18; doubles lose the last digit beside an outlier.
SELECT count(*) AS cells,
       count(*) FILTER (stockout_flag) AS stockout_cells,
       count(*) FILTER (overflow_flag) AS overflow_cells,
       [(exact + sign(exact) * 500000001000000) // 1000000000000000 / 1000
        FOR exact IN [sum(quintillionths) // count(quintillionths)]][1] AS avg_utilization
FROM (SELECT *, stock_level * 1e18::HUGEINT // nullif(warehouse_capacity, 0) AS quintillionths
      FROM silver_inventory)
