SELECT fecha, region, producto, cantidad, precio_unitario FROM ventas_feed
