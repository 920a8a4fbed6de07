SELECT r.region, r.anio, r.mes,
       arg_max(r.total_ventas, r.snapshot_date) AS total_ventas,
       max(r.snapshot_date) FILTER (p.total_ventas IS NULL) AS inserted_on,
       max(r.snapshot_date) FILTER (p.total_ventas IS DISTINCT FROM r.total_ventas) AS updated_on
FROM snapshot_reports r
JOIN mornings m USING (snapshot_date)
LEFT JOIN snapshot_reports p
    ON p.snapshot_date = m.previous_date AND p.region = r.region
    AND p.anio IS NOT DISTINCT FROM r.anio AND p.mes IS NOT DISTINCT FROM r.mes
GROUP BY ALL
HAVING max(r.snapshot_date) = (SELECT max(snapshot_date) FROM mornings)
