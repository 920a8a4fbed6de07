SELECT producto, total_ventas, position, running::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (running - total_ventas) * 100 < overall * 80 THEN 'A'
            WHEN (running - total_ventas) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS position, sum(total_ventas) OVER ranked AS running,
           sum(total_ventas) OVER () AS overall
    FROM (SELECT producto, sum(amount) AS total_ventas FROM sales GROUP BY ALL)
    WHERE total_ventas > 0
    WINDOW ranked AS (ORDER BY total_ventas DESC, producto)
)
