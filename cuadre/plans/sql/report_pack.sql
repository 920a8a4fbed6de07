SELECT 'monthly' AS report, count(*) AS report_rows,
       coalesce(sum(total_ventas), 0)::DOUBLE AS control_total
FROM monthly_report
UNION ALL
SELECT 'product', count(DISTINCT producto), coalesce(sum(amount), 0) FROM sales
UNION ALL
SELECT 'region', count(*), coalesce(sum(mean), 0)
FROM (SELECT avg(amount) AS mean FROM sales GROUP BY region)
UNION ALL
SELECT 'top', count(*), coalesce(sum(amount), 0) FROM (FROM sales ORDER BY amount DESC LIMIT 10)
