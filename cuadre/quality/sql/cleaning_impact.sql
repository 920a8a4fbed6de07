SELECT region, anio, mes,
       coalesce(sum(amount), 0) AS loaded_total,
       coalesce(sum(amount) FILTER (copy > 1), 0) AS duplicate_total,
       coalesce(sum(amount) FILTER (copy = 1 AND NOT complete), 0) AS null_total,
       coalesce(sum(amount) FILTER (copy = 1 AND complete), 0) AS clean_total
FROM (SELECT *, row_number() OVER (PARTITION BY sale) AS copy FROM described WHERE source = 'raw')
GROUP BY ALL
