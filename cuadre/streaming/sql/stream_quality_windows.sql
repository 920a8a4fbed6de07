SELECT (received_at - INTERVAL 8 HOURS)::DATE + INTERVAL 8 HOURS AS window_start, region,
       count(*) AS loaded,
       count(*) - count(DISTINCT sale) AS duplicates,
       count(DISTINCT sale) FILTER (NOT complete) AS null_rows,
       count(DISTINCT sale) FILTER (complete) AS clean
FROM feed_rows
GROUP BY ALL
