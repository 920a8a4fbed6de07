SELECT r.*,
       sum(r.total_ventas) OVER (PARTITION BY r.region, r.anio ORDER BY r.mes) AS year_to_date,
       (r.total_ventas - m.total_ventas)::DOUBLE / m.total_ventas::DOUBLE AS month_growth,
       (r.total_ventas - y.total_ventas)::DOUBLE / y.total_ventas::DOUBLE AS year_growth
FROM monthly_report r
LEFT JOIN monthly_report m
    ON m.region = r.region AND m.anio * 12 + m.mes + 1 = r.anio * 12 + r.mes AND m.total_ventas > 0
LEFT JOIN monthly_report y
    ON y.region = r.region AND y.anio + 1 = r.anio AND y.mes = r.mes AND y.total_ventas > 0
WHERE r.anio IS NOT NULL
