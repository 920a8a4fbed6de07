SELECT region, sale_day,
       count(*) FILTER (on_time) AS on_time_sales,
       coalesce(sum(amount) FILTER (on_time), 0) AS on_time_total,
       count(*) FILTER (NOT on_time) AS late_sales,
       coalesce(sum(amount) FILTER (NOT on_time), 0) AS late_total
FROM (SELECT *, received_at < sale_day + INTERVAL 32 HOURS AS on_time FROM feed_sales)
WHERE sale_day IS NOT NULL
GROUP BY ALL
