-- uses: gold_obt
SELECT product,
       max(rate) FILTER (shown = 'APAC') AS otif_apac,
       max(rate) FILTER (shown = 'EU') AS otif_eu,
       max(rate) FILTER (shown = 'LATAM') AS otif_latam,
       max(rate) FILTER (shown = 'NA') AS otif_na,
       max(rate) FILTER (shown IS NULL) AS otif_other
FROM (
    SELECT product, IF(region IN ('APAC', 'EU', 'LATAM', 'NA'), region, NULL) AS shown,
           round(1000 * sum(on_time_orders) / sum(total_orders)) / 10 AS rate
    FROM gold_obt
    WHERE total_orders > 0
    GROUP BY ALL
)
GROUP BY product
