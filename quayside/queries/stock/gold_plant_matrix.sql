-- uses: gold_obt
-- Ratios are summed as 128-bit integers in units of 1e-18; doubles lose the last digit beside an outlier.
SELECT product, max(rate) FILTER (shown = 'APAC-1') AS apac_1, max(rate) FILTER (shown = 'EU-1') AS eu_1,
       max(rate) FILTER (shown = 'LATAM-1') AS latam_1, max(rate) FILTER (shown = 'NA-1') AS na_1,
       max(rate) FILTER (shown IS NULL) AS other_plants
FROM (
    SELECT product, IF(plant IN ('APAC-1', 'EU-1', 'LATAM-1', 'NA-1'), plant, NULL) AS shown,
           [(exact + sign(exact) * 50000001000000) // 100000000000000 / 10000
            FOR exact IN [sum(quintillionths) // count(quintillionths)]][1] AS rate
    FROM (SELECT *, produced_quantity * 1e18::HUGEINT // nullif(production_capacity, 0) AS quintillionths
          FROM gold_obt)
    WHERE plant IS NOT NULL
    GROUP BY ALL
)
GROUP BY product
