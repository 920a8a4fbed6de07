SELECT fecha, region, producto, amount AS venta_total
FROM sales
ORDER BY venta_total DESC, fecha, region, producto
LIMIT 10
