SELECT dimension, value,
       row_number() OVER (PARTITION BY dimension ORDER BY value) AS sort_position,
       (SELECT min(date) FROM inventory) AS min_date,
       (SELECT max(date) FROM inventory) AS max_date
FROM (SELECT 'region' AS dimension, region AS value FROM inventory UNION SELECT 'product', product FROM inventory)
