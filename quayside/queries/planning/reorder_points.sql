-- uses: demand_cells
WITH leads AS (
    SELECT region, product, quarter, unnest(leads) AS days FROM demand_cells
), by_quarter AS (
    SELECT region, product, quarter, avg(days) AS mean, stddev_pop(days) AS sd FROM leads GROUP BY ALL
), by_site AS (
    SELECT region, product, avg(days) AS mean, stddev_pop(days) AS sd FROM leads GROUP BY ALL
), demands AS (
    SELECT region, product, quarter, count(*) AS days, avg(demand) AS mean_demand, stddev_pop(demand) AS sd_demand
    FROM demand_cells GROUP BY ALL
)
SELECT demands.*, ifnull(q.mean, s.mean) AS mean_lead_days, ifnull(q.sd, s.sd) AS sd_lead_days,
       1.645 * sqrt(mean_lead_days * sd_demand ** 2 + mean_demand ** 2 * sd_lead_days ** 2) AS safety_stock,
       mean_demand * mean_lead_days + safety_stock AS reorder_point
FROM demands LEFT JOIN by_quarter q USING (region, product, quarter) LEFT JOIN by_site s USING (region, product)
