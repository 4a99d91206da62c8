SELECT * FROM inventory ANTI JOIN inventory_updates USING (date, region, product)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at)
FROM inventory_updates
QUALIFY row_number() OVER (PARTITION BY date, region, product ORDER BY changed_at DESC, update_id DESC) = 1
