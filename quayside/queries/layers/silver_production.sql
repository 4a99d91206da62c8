SELECT DISTINCT ON (date, region, product)
       date, plant, region, product, produced_quantity, production_capacity,
       produced_quantity / nullif(production_capacity, 0) AS utilization_rate,
       produced_quantity > production_capacity AS over_capacity
FROM production
ORDER BY plant NULLS LAST, produced_quantity NULLS LAST, production_capacity NULLS LAST
