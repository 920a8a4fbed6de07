WITH grouped AS (
    SELECT snapshot_date, sale,
           if(region IN ('Norte', 'Sur', 'Este', 'Oeste'), region, 'other') AS region
    FROM snapshot_sales
),
expected AS (SELECT *, unnest(['Norte', 'Sur', 'Este', 'Oeste', 'other']) AS region FROM mornings)
SELECT e.snapshot_date, e.region,
       (SELECT count(*) FROM grouped g
        WHERE g.snapshot_date = e.snapshot_date AND g.region = e.region) AS clean_rows,
       CASE WHEN e.previous_date IS NOT NULL THEN count(earlier.region) END AS previous_rows,
       previous_rows - count(kept.region) AS lost_rows,
       coalesce(lost_rows * 10 > previous_rows * 3, false) AS suspect
FROM expected e
LEFT JOIN grouped earlier ON earlier.snapshot_date = e.previous_date AND earlier.region = e.region
LEFT JOIN grouped kept ON kept.snapshot_date = e.snapshot_date AND kept.sale = earlier.sale
GROUP BY e.snapshot_date, e.previous_date, e.region
