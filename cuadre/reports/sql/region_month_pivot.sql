SELECT anio, mes,
       round_even(sum(amount) FILTER (region = 'Norte'), 2) AS norte,
       round_even(sum(amount) FILTER (region = 'Sur'), 2) AS sur,
       round_even(sum(amount) FILTER (region = 'Este'), 2) AS este,
       round_even(sum(amount) FILTER (region = 'Oeste'), 2) AS oeste,
       round_even(sum(amount) FILTER (region NOT IN ('Norte', 'Sur', 'Este', 'Oeste')), 2)
           AS other_regions,
       round_even(sum(amount), 2) AS total_ventas
FROM sales
GROUP BY ALL
