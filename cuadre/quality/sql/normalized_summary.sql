WITH trimmed AS (
    SELECT regexp_replace(COLUMNS('^(fecha|region)$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
           producto, cantidad, precio_unitario, amount
    FROM sales
),
parsed AS (
    SELECT *, coalesce(
        try_strptime(regexp_extract(fecha, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract(fecha, '^(\d{4}/\d\d?/\d\d?)($|[ T])', 1), '%Y/%m/%d'),
        try_strptime(regexp_extract(fecha, '^(\d\d?/\d\d?/\d{4})($|[ T])', 1), '%d/%m/%Y')
    )::DATE AS day
    FROM trimmed
),
repaired AS (
    SELECT DISTINCT day, coalesce(day::VARCHAR, fecha), coalesce(official, region) AS region,
           producto, cantidad, precio_unitario, amount
    FROM parsed
    LEFT JOIN (SELECT unnest(['Norte', 'Sur', 'Este', 'Oeste']) AS official)
        ON lower(official) = lower(region)
)
SELECT region, year(day)::INT AS anio, month(day)::INT AS mes,
       round_even(sum(amount), 2) AS total_ventas
FROM repaired
GROUP BY ALL
