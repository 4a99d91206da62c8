SELECT plant, product, count(*) AS days,
       round(sum(produced_quantity::BIGINT - production_capacity) / count(*))::BIGINT AS avg_excess
FROM production
WHERE plant IS NOT NULL AND produced_quantity > production_capacity
GROUP BY ALL
