SELECT fecha, region, producto, cantidad, precio_unitario, amount AS venta_total, anio, mes
FROM sales
