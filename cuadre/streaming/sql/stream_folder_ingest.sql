SELECT producto, count(*) AS transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(amount) AS total_ventas
FROM (SELECT DISTINCT * FROM described WHERE source = 'files' AND complete)
GROUP BY ALL
