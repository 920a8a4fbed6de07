SELECT * FROM monthly_report ORDER BY region, anio NULLS FIRST, mes NULLS FIRST
