WITH medians AS (
    SELECT producto,
           ((prices[(n + 1) // 2]::DECIMAL(30, 4) + prices[n // 2 + 1]) * 0.5)::DECIMAL(19, 5)
               AS median_price
    FROM (
        SELECT producto, count(*) AS n, list(precio_unitario ORDER BY precio_unitario) AS prices
        FROM sales
        WHERE precio_unitario > 0
        GROUP BY ALL
    )
    WHERE n >= 5
)
SELECT fecha, region, producto, cantidad, precio_unitario, median_price,
       CASE WHEN precio_unitario > 3 * median_price THEN 'high'
            WHEN 3 * precio_unitario::DECIMAL(30, 4) < median_price THEN 'low' END AS direction
FROM sales JOIN medians USING (producto)
WHERE precio_unitario > 0 AND direction IS NOT NULL
