WITH verdicts AS (
    SELECT snapshot_date, count(*) FILTER (NOT complete) AS null_rows, null_rows = 0 AS accepted
    FROM snapshot_rows
    GROUP BY snapshot_date
),
live AS (
    SELECT *, max(snapshot_date) FILTER (accepted) OVER (ORDER BY snapshot_date) AS live_snapshot
    FROM verdicts
)
SELECT live.*, count(amount) AS table_rows, coalesce(sum(amount), 0) AS table_total
FROM live LEFT JOIN snapshot_sales s ON s.snapshot_date = live_snapshot
GROUP BY ALL
