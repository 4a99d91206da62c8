-- uses: gold_obt
SELECT region, product, count(*) AS days, count(*) FILTER (daily_gap < 0) AS negative_days
FROM gold_obt
GROUP BY region, product
