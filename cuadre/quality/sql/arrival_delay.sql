SELECT *,
       sum(transacciones) OVER (PARTITION BY region ORDER BY delay_days)
           / sum(transacciones) OVER (PARTITION BY region) AS arrived_share
FROM (
    SELECT region, (received_at::DATE - sale_day)::INT AS delay_days, count(*) AS transacciones,
           sum(amount) AS total_ventas
    FROM feed_sales
    WHERE sale_day IS NOT NULL
    GROUP BY ALL
)
