SELECT * FROM ventas_raw WHERE COLUMNS(*) IS NOT NULL
