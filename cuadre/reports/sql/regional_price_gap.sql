WITH totals AS (
    SELECT region, anio, mes, producto, sum(amount) AS revenue, sum(cantidad) AS units
    FROM purchases
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(other.revenue)::DOUBLE / sum(other.units) AS outside_price
    FROM totals own JOIN totals other USING (anio, mes, producto)
    WHERE other.region <> own.region
    GROUP BY ALL
)
SELECT region, anio, mes, count(*) AS shared_products, sum(revenue) AS total_ventas,
       sum(revenue)::DOUBLE / sum(units * outside_price) AS price_ratio
FROM compared
GROUP BY ALL
