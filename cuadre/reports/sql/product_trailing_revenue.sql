SELECT *,
       sum(total_ventas) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS total_7d,
       sum(total_ventas) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS total_28d
FROM (SELECT producto, sale_day, sum(amount) AS total_ventas FROM dated_sales GROUP BY ALL)
WINDOW days AS (PARTITION BY producto ORDER BY sale_day)
