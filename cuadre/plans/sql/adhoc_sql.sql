SELECT region, producto, count(*) AS transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(amount) AS total_ventas
FROM sales
GROUP BY ALL
