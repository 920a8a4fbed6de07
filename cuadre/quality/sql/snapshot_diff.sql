WITH later AS (
    SELECT snapshot_date, fecha, region, producto, cantidad, precio_unitario
    FROM snapshot_sales JOIN mornings USING (snapshot_date)
    WHERE previous_date IS NOT NULL
),
earlier AS (
    SELECT m.snapshot_date, fecha, region, producto, cantidad, precio_unitario
    FROM snapshot_sales s JOIN mornings m ON s.snapshot_date = m.previous_date
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
