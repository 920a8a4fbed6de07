SELECT region, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY region ORDER BY received_at) AS silent_until
FROM (SELECT DISTINCT region, received_at FROM ventas_feed)
WHERE region IN ('Norte', 'Sur', 'Este', 'Oeste')
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM ventas_feed))
    > silent_from + INTERVAL 24 HOURS
