SELECT region, anio, mes,
       (row_number() OVER (month ORDER BY total_ventas DESC, producto))::INT AS position,
       producto, total_ventas,
       CASE WHEN sum(total_ventas) OVER month > 0
            THEN total_ventas::DOUBLE / (sum(total_ventas) OVER month)::DOUBLE END AS share
FROM (SELECT region, anio, mes, producto, sum(amount) AS total_ventas FROM dated_sales GROUP BY ALL)
WINDOW month AS (PARTITION BY region, anio, mes)
QUALIFY position <= 10
