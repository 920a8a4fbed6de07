WITH days AS (
    SELECT producto, sale_day, sale_day - (row_number() OVER life)::INT AS run,
           sale_day - lag(sale_day) OVER life - 1 AS pause
    FROM (SELECT DISTINCT producto, sale_day FROM dated_sales WHERE cantidad > 0)
    WINDOW life AS (PARTITION BY producto ORDER BY sale_day)
)
SELECT producto, min(sale_day) AS first_day, max(sale_day) AS last_day,
       count(*)::INT AS selling_days, max(streak)::INT AS longest_streak,
       coalesce(max(pause), 0)::INT AS longest_pause
FROM (SELECT *, count(*) OVER (PARTITION BY producto, run) AS streak FROM days)
GROUP BY ALL
