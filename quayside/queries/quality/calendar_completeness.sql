SELECT count(DISTINCT date) AS dates,
       count(DISTINCT region) AS regions,
       count(DISTINCT product) AS products,
       count(DISTINCT (region, product)) AS sites,
       ifnull(max(date) - min(date) + 1, 0) AS calendar_days,
       calendar_days * regions * products AS expected_rows,
       count(*) AS observed_rows,
       observed_rows - expected_rows AS excess_rows
FROM inventory
