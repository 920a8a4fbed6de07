WITH in_force AS (
    SELECT *, (SELECT max(l.valid_from) FROM product_limits l
               WHERE l.producto = s.producto AND l.valid_from <= s.sale_day) AS valid_from
    FROM sales s
)
SELECT fecha, region, producto, cantidad, precio_unitario, valid_from,
       count(*) FILTER (cantidad < cantidad_min OR cantidad > cantidad_max) > 0 AS bad_cantidad,
       count(*) FILTER (precio_unitario < precio_min OR precio_unitario > precio_max) > 0
           AS bad_precio,
       CASE WHEN valid_from IS NULL THEN 'unchecked'
            WHEN bad_cantidad OR bad_precio THEN 'invalid'
            ELSE 'valid' END AS status
FROM in_force LEFT JOIN product_limits USING (producto, valid_from)
GROUP BY fecha, region, producto, cantidad, precio_unitario, valid_from
