-- uses: gold_obt
SELECT 'quarter' AS granularity, 'Q' || quarter(date) AS period, * FROM gold_obt
UNION ALL
SELECT 'month', strftime(date, '%Y-%m'), * FROM gold_obt
