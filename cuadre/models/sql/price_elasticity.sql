SELECT producto, count(*) AS observations,
       regr_slope(ln(cantidad), ln(precio_unitario)) AS elasticity,
       regr_intercept(ln(cantidad), ln(precio_unitario)) AS intercept
FROM purchases
GROUP BY ALL
HAVING count(*) >= 30 AND count(DISTINCT precio_unitario) > 1
