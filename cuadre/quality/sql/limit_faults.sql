WITH entries AS (
    SELECT producto, valid_from, count(*) AS different_rows,
           producto IS NULL OR valid_from IS NULL AS unusable,
           NOT unusable AND count(*) > 1 AS conflicting,
           NOT unusable
               AND (max(cantidad_min) > min(cantidad_max) OR max(precio_min) > min(precio_max))
               AS impossible
    FROM (SELECT DISTINCT * FROM product_limits)
    GROUP BY producto, valid_from
)
SELECT producto, valid_from, fault, different_rows
FROM entries UNPIVOT (applies FOR fault IN (unusable, conflicting, impossible))
WHERE applies
