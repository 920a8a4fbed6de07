WITH yearly AS (
    -- Prices are whole multiples of 1e-16, so that large effects cancel without loss.
    SELECT region, anio, producto, sum(amount) AS revenue, sum(cantidad) AS units,
           (revenue * 10_000_000_000_000_000)::HUGEINT // units AS price
    FROM purchases
    WHERE anio IS NOT NULL
    GROUP BY region, anio, producto
)
SELECT region, anio,
       coalesce(sum((l.units - e.units) * e.price), 0) / 1e16 AS volume_effect,
       coalesce(sum((l.price - e.price) * l.units), 0) / 1e16 AS price_effect,
       coalesce(sum(l.revenue) FILTER (e.revenue IS NULL), 0) AS new_effect,
       coalesce(-sum(e.revenue) FILTER (l.revenue IS NULL), 0) AS lost_effect,
       sum(l.revenue) - sum(e.revenue) AS revenue_change
FROM yearly l
FULL JOIN (SELECT * REPLACE (anio + 1 AS anio) FROM yearly) e USING (region, anio, producto)
GROUP BY ALL
HAVING count(l.revenue) > 0 AND count(e.revenue) > 0
