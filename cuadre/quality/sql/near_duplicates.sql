SELECT fecha, region, producto, a.cantidad, a.precio_unitario, count(*) AS twins
FROM sales a JOIN sales b USING (fecha, region, producto)
WHERE a.precio_unitario = b.precio_unitario AND abs(a.cantidad::HUGEINT - b.cantidad) = 1
   OR a.cantidad = b.cantidad
      AND abs(a.precio_unitario::DECIMAL(38, 4) - b.precio_unitario) BETWEEN 0.0001 AND 0.01
GROUP BY ALL
