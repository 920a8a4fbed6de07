SELECT region, regexp_replace(fecha, '[0-9]', '9', 'g') AS shape, count(*) AS transacciones,
       sum(amount) AS total_ventas, min(fecha) AS example
FROM sales
WHERE sale_day IS NULL
GROUP BY ALL
