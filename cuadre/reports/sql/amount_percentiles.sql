SELECT region, n AS transacciones,
       amounts[(25 * n + 99) // 100] AS p25,
       amounts[(50 * n + 99) // 100] AS p50,
       amounts[(75 * n + 99) // 100] AS p75,
       amounts[(90 * n + 99) // 100] AS p90,
       amounts[(99 * n + 99) // 100] AS p99
FROM (SELECT region, count(*) AS n, list(amount ORDER BY amount) AS amounts FROM sales GROUP BY ALL)
