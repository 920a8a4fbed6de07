WITH months AS (
    SELECT region, mes, anio * 12 + mes AS number, sum(amount) AS revenue
    FROM dated_sales
    GROUP BY ALL
    HAVING revenue > 0
),
ratios AS (
    SELECT m.region, m.mes,
           m.revenue::DOUBLE * 12
               / sum(n.revenue::DOUBLE * if(abs(n.number - m.number) = 6, 0.5, 1)) AS to_trend
    FROM months m JOIN months n ON n.region = m.region AND abs(n.number - m.number) <= 6
    GROUP BY m.region, m.mes, m.number, m.revenue
    HAVING count(*) = 13
)
SELECT region, mes, count(*)::INT AS years_used, avg(to_trend) AS seasonal_index
FROM ratios
GROUP BY ALL
