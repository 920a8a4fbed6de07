WITH stored AS (
    SELECT snapshot_date, count(amount) AS stored_rows, coalesce(sum(amount), 0) AS stored_total
    FROM mornings LEFT JOIN snapshot_sales USING (snapshot_date)
    GROUP BY ALL
),
reported AS (
    SELECT snapshot_date, count(total_ventas) AS report_rows,
           coalesce(sum(total_ventas), 0) AS report_total
    FROM mornings LEFT JOIN snapshot_reports USING (snapshot_date)
    GROUP BY ALL
)
SELECT * FROM stored JOIN reported USING (snapshot_date)
