SELECT region, producto,
       CASE grouping(anio, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS period,
       anio, mes, count(*) AS transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(amount) AS total_ventas
FROM sales
GROUP BY CUBE (region, producto), ROLLUP (anio, mes)
HAVING count(*) > 0
