SELECT * FROM ventas_raw
