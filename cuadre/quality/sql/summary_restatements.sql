WITH earlier AS (
    SELECT m.snapshot_date, region, anio, mes, total_ventas AS previous_total
    FROM snapshot_reports r JOIN mornings m ON r.snapshot_date = m.previous_date
)
SELECT snapshot_date, region, anio, mes, previous_total, total_ventas,
       coalesce(total_ventas, 0) - coalesce(previous_total, 0) AS difference
FROM (FROM earlier FULL JOIN snapshot_reports USING (snapshot_date, region, anio, mes))
JOIN mornings USING (snapshot_date)
WHERE last_day(make_date(anio, mes, 1)) < previous_date
  AND previous_total IS DISTINCT FROM total_ventas
