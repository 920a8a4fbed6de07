SELECT count(*) AS loaded,
       count(*) - count(fecha) AS null_fecha,
       count(*) - count(region) AS null_region,
       count(*) - count(producto) AS null_producto,
       count(*) - count(cantidad) AS null_cantidad,
       count(*) - count(precio_unitario) AS null_precio_unitario,
       count(*) FILTER (NOT complete) AS null_rows,
       null_rows = 0 AS accepted
FROM described
WHERE source = 'raw'
