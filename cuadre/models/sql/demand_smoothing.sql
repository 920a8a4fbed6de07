WITH RECURSIVE monthly AS (
    SELECT region, producto, anio * 12 + mes AS number, sum(cantidad)::DOUBLE AS units
    FROM sales
    WHERE cantidad > 0 AND sale_day < DATE '2026-01-01'
    GROUP BY ALL
),
smoothed AS (
    SELECT region, producto, min(number) AS number, 1 AS months, arg_min(units, number) AS level,
           0::DOUBLE AS errors
    FROM monthly
    GROUP BY region, producto
    UNION ALL
    SELECT s.region, s.producto, s.number + 1, months + 1, 0.3 * coalesce(units, 0) + 0.7 * level,
           errors + abs(coalesce(units, 0) - level)
    FROM smoothed s
    LEFT JOIN monthly m
        ON m.region = s.region AND m.producto = s.producto AND m.number = s.number + 1
    WHERE s.number < 2025 * 12 + 12
)
SELECT region, producto, months AS series_months, level AS smoothed_units,
       errors / nullif(months - 1, 0) AS mean_error
FROM smoothed
WHERE number = 2025 * 12 + 12
