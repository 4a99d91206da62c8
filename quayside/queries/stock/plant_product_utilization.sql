-- uses: silver_production
-- Ratios are summed as 128-bit integers in units of 1e-18; doubles lose the last digit beside an outlier.
SELECT plant, product,
       [(exact + sign(exact) * 500000001000000) // 1000000000000000 / 1000
        FOR exact IN [sum(quintillionths) // count(quintillionths)]][1] AS avg_utilization,
       round(1000 * count(*) FILTER (over_capacity) / count(*)) / 10 AS over_capacity_pct
FROM (SELECT *, produced_quantity * 1e18::HUGEINT // nullif(production_capacity, 0) AS quintillionths
      FROM silver_production)
GROUP BY plant, product
