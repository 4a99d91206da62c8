SELECT region, product, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INTEGER AS missing_days
FROM (SELECT *, lead(date) OVER (PARTITION BY region, product ORDER BY date) AS next_date FROM inventory)
WHERE next_date - date > 1
