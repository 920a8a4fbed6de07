WITH in_force AS (
    SELECT *, (SELECT max(l.valid_from) FROM product_limits l
               WHERE l.producto = s.producto AND l.valid_from <= s.sale_day) AS valid_from
    FROM feed_sales s
)
SELECT fecha, region, producto, cantidad, precio_unitario,
       count(*) FILTER (cantidad < cantidad_min OR cantidad > cantidad_max) > 0 AS bad_cantidad,
       count(*) FILTER (precio_unitario < precio_min OR precio_unitario > precio_max) > 0
           AS bad_precio
FROM in_force JOIN product_limits USING (producto, valid_from)
GROUP BY ALL
HAVING bad_cantidad OR bad_precio
