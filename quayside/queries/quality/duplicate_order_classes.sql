SELECT order_id, count(*) AS row_count,
       count(DISTINCT region) AS regions,
       count(DISTINCT product) AS products,
       count(DISTINCT order_date) AS order_dates,
       count(DISTINCT requested_delivery_date) AS requested_dates,
       count(DISTINCT actual_delivery_date) AS actual_dates,
       count(DISTINCT quantity) AS quantities,
       IF(greatest(regions, products, order_dates, requested_dates, actual_dates, quantities) > 1,
          'divergent', 'identical') AS kind
FROM customer_orders
GROUP BY order_id
HAVING count(*) > 1
