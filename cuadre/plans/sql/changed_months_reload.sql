WITH sides AS (
    SELECT m.snapshot_date, anio, mes,
           list(sale ORDER BY sale) FILTER (s.snapshot_date = m.snapshot_date) AS later,
           list(sale ORDER BY sale) FILTER (s.snapshot_date = m.previous_date) AS earlier
    FROM snapshot_sales s JOIN mornings m ON s.snapshot_date IN (m.snapshot_date, m.previous_date)
    GROUP BY ALL
)
SELECT snapshot_date, anio, mes,
       CASE WHEN earlier IS NULL THEN 'added'
            WHEN later IS NULL THEN 'removed'
            WHEN earlier = later THEN 'kept'
            ELSE 'rewritten' END AS action,
       coalesce(len(later), 0) AS month_rows
FROM sides
