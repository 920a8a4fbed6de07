-- Sold units stand on a pile whose height is the running balance. The units that a day adds are
-- those between its opening height and that plus its sales; each new low after it takes some away.
WITH days AS (
    SELECT region, producto, sale_day AS day, sum(greatest(cantidad, 0)) AS sold,
           -sum(least(cantidad, 0)) AS returned,
           sum(sum(cantidad)) OVER (PARTITION BY region, producto ORDER BY sale_day) AS closing
    FROM dated_sales
    GROUP BY region, producto, sale_day
),
matched AS (
    SELECT region, producto, r.day AS return_day, s.day AS sale_day,
           least(s.closing + s.returned, min(r.closing) OVER since_sale)
               - greatest(s.closing + s.returned - s.sold, r.closing) AS units
    FROM days s JOIN days r USING (region, producto)
    WHERE s.day <= r.day AND r.returned > 0
    WINDOW since_sale AS (PARTITION BY region, producto, s.day ORDER BY r.day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY units > 0
)
SELECT region, producto, return_day, sale_day, units::BIGINT AS units FROM matched
UNION ALL
SELECT d.region, d.producto, day, NULL, (returned - coalesce(sum(m.units), 0))::BIGINT AS uncovered
FROM days d LEFT JOIN matched m
  ON m.region = d.region AND m.producto = d.producto AND m.return_day = d.day
GROUP BY d.region, d.producto, day, returned
HAVING uncovered > 0
