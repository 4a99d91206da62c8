-- uses: silver_inventory
WITH tests AS (
    SELECT 'stockout' AS measure, region, date, stockout_flag AS passed FROM silver_inventory
    UNION ALL SELECT 'overflow', region, date, overflow_flag FROM silver_inventory
), rates AS (
    SELECT measure, region, quarter(date) AS q, round(1000 * sum(passed::INTEGER) / count(passed)) / 10 AS rate
    FROM tests
    GROUP BY ALL
)
SELECT measure, region, max(rate) FILTER (q = 1) AS q1, max(rate) FILTER (q = 2) AS q2,
       max(rate) FILTER (q = 3) AS q3, max(rate) FILTER (q = 4) AS q4
FROM rates
GROUP BY measure, region
