-- uses: order_stockout_exposure, obt_slice
WITH figures AS (
    SELECT count(*) FILTER (had_stockout) AS exposed_orders,
           ifnull(avg(on_time::INTEGER) FILTER (NOT had_stockout), 0)
               - ifnull(avg(on_time::INTEGER) FILTER (had_stockout), 0) AS rate_gap,
           (SELECT sum(on_time_orders) FROM obt_slice) AS punctual,
           (SELECT nullif(sum(total_orders), 0) FROM obt_slice) AS placed
    FROM order_stockout_exposure
    WHERE region IN (SELECT region FROM obt_slice) AND product IN (SELECT product FROM obt_slice)
      AND order_date BETWEEN (SELECT min(date) FROM obt_slice) AND (SELECT max(date) FROM obt_slice)
), tenths AS (
    SELECT *, round(1000 * punctual / placed)::BIGINT AS today,
           floor(1000 * (punctual + exposed_orders * rate_gap) / placed + 0.5 + 1e-11)::BIGINT AS possible
    FROM figures
)
SELECT exposed_orders, today / 10 AS current_pct, possible / 10 AS potential_pct, (possible - today) / 10 AS gain_points
FROM tenths
