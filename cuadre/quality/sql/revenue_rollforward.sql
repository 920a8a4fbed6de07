WITH changes AS (
    SELECT m.snapshot_date, previous_date, sale, fecha, sale_day, anio, mes, region, producto,
           cantidad, precio_unitario, amount, s.snapshot_date = m.snapshot_date AS added
    FROM snapshot_sales s JOIN mornings m ON s.snapshot_date IN (m.snapshot_date, m.previous_date)
    WHERE previous_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY m.snapshot_date, sale) = 1
),
explained AS (
    SELECT *, CASE
        WHEN added AND EXISTS (
            FROM snapshot_sales s WHERE s.sale = c.sale AND s.snapshot_date < c.snapshot_date
        ) THEN 'restored'
        WHEN NOT added AND anio IS NOT NULL AND NOT EXISTS (
            FROM snapshot_sales s
            WHERE s.snapshot_date = c.snapshot_date AND s.anio = c.anio AND s.mes = c.mes
        ) THEN 'rolled_off' END AS cause
    FROM changes c
),
judged AS (
    SELECT *, CASE
        WHEN cause IS NOT NULL THEN cause
        WHEN row_number() OVER (PARTITION BY snapshot_date, fecha, region, producto, cause, added
                                ORDER BY cantidad, precio_unitario)
             <= least(count(*) FILTER (added) OVER alike, count(*) FILTER (NOT added) OVER alike)
        THEN 'corrected'
        WHEN NOT added THEN 'withdrawn'
        WHEN sale_day < previous_date THEN 'late'
        ELSE 'new' END AS movement
    FROM explained
    WINDOW alike AS (PARTITION BY snapshot_date, fecha, region, producto, cause)
)
SELECT snapshot_date, region, movement, count(*) FILTER (added) AS added_sales,
       count(*) FILTER (NOT added) AS removed_sales,
       sum(if(added, amount, -amount)) AS revenue_change
FROM judged
GROUP BY ALL
