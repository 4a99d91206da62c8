-- uses: gold_obt
SELECT *, 'Q' || quarter(date) AS period_quarter, strftime(date, '%Y-%m') AS period_month
FROM gold_obt
WHERE region IN ('EU', 'LATAM', 'NA') AND date BETWEEN DATE '2023-04-01' AND DATE '2024-09-30'
