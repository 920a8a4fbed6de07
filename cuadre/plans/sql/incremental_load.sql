WITH received AS (
    SELECT received_at::DATE AS received_on, count(*) AS loaded,
           count(*) FILTER (NOT complete) AS null_rows
    FROM feed_rows
    GROUP BY ALL
),
intake AS (
    SELECT *, (SELECT count(*) FROM feed_sales WHERE received_at::DATE = received_on) AS inserted
    FROM received
)
SELECT *, loaded - null_rows - inserted AS already_known,
       (sum(inserted) OVER (ORDER BY received_on))::BIGINT AS table_rows
FROM intake
