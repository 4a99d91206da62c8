-- uses: exposure_group_otif, gold_obt
WITH figures AS (
    SELECT ifnull(max(orders) FILTER (had_stockout), 0) AS exposed_orders,
           ifnull(max(otif_pct) FILTER (had_stockout), 0) AS exposed_pct,
           ifnull(max(otif_pct) FILTER (NOT had_stockout), 0) AS unexposed_pct,
           (SELECT sum(on_time_orders) FROM gold_obt) AS punctual,
           (SELECT nullif(sum(total_orders), 0) FROM gold_obt) AS placed
    FROM exposure_group_otif
), tenths AS (
    SELECT *, round(1000 * punctual / placed)::BIGINT AS today,
           round((1000 * punctual + exposed_orders * round(10 * (unexposed_pct - exposed_pct))) / placed)::BIGINT
               AS possible
    FROM figures
)
SELECT exposed_orders, exposed_pct, unexposed_pct,
       today / 10 AS current_pct, possible / 10 AS potential_pct, (possible - today) / 10 AS gain_points
FROM tenths
