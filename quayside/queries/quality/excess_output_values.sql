SELECT produced_quantity::DOUBLE - production_capacity AS value, 40 AS bins
FROM production
WHERE produced_quantity > production_capacity
