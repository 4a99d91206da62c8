-- uses: gold_obt
-- Ratios are summed as 128-bit integers in units of 1e-18; doubles lose the last digit beside an outlier.
SELECT plant, region, product, count(*) AS days,
       [(exact + sign(exact) * 50000001000000) // 100000000000000 / 10000
        FOR exact IN [sum(quintillionths) // count(quintillionths)]][1] AS avg_utilization,
       count(*) FILTER (over_capacity) AS over_capacity_days,
       round(10000 * over_capacity_days / count(*)) / 100 AS over_capacity_pct
FROM (SELECT *, produced_quantity * 1e18::HUGEINT // nullif(production_capacity, 0) AS quintillionths
      FROM gold_obt)
WHERE plant IS NOT NULL
GROUP BY plant, region, product
