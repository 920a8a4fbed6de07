WITH days AS (
    SELECT DISTINCT region, sale_day
    FROM dated_sales
    WHERE region IN ('Norte', 'Sur', 'Este', 'Oeste')
),
gaps AS (
    SELECT region, sale_day + 1 AS gap_start,
           lead(sale_day) OVER (PARTITION BY region ORDER BY sale_day) - 1 AS gap_end
    FROM days
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(DISTINCT sale_day) FROM days WHERE sale_day BETWEEN gap_start AND gap_end)::INT
           AS days_others_sold
FROM gaps
WHERE gap_end >= gap_start
