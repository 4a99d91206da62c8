-- uses: gold_obt, undelivered_overview
SELECT region, product, sum(undelivered_orders)::BIGINT AS undelivered_orders,
       (SELECT undelivered_pct FROM undelivered_overview) AS overall_pct
FROM gold_obt
WHERE undelivered_orders > 0
GROUP BY region, product
