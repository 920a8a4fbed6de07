SELECT *,
       row_number() OVER (ORDER BY region, anio NULLS FIRST, mes NULLS FIRST) AS position,
       count(*) OVER () AS report_rows
FROM monthly_report
ORDER BY position
