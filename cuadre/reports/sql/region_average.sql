SELECT region, sum(amount)::DOUBLE / count(*) AS promedio_venta FROM sales GROUP BY ALL
