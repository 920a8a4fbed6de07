WITH numbered AS (
    SELECT snapshot_date, row_number() OVER in_order AS number,
           lead(snapshot_date) OVER in_order AS next_date
    FROM mornings
    WINDOW in_order AS (ORDER BY snapshot_date)
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY sale ORDER BY number) AS run
    FROM snapshot_sales JOIN numbered USING (snapshot_date)
)
SELECT fecha, region, producto, cantidad, precio_unitario, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY number) AS valid_to
FROM runs
GROUP BY fecha, region, producto, cantidad, precio_unitario, run
