WITH lines AS (
    SELECT DISTINCT batch_id, sale, min(received_at) OVER (PARTITION BY batch_id) AS started_at
    FROM feed_rows
),
origins AS (
    SELECT batch_id,
           first(batch_id) OVER (PARTITION BY sale ORDER BY started_at, batch_id) AS origin
    FROM lines
)
SELECT batch_id, sum(n)::BIGINT AS line_count,
       (sum(n) FILTER (origin <> batch_id))::BIGINT AS known_lines,
       first(origin ORDER BY n DESC, origin) FILTER (origin <> batch_id) AS source_batch_id
FROM (SELECT batch_id, origin, count(*) AS n FROM origins GROUP BY ALL)
GROUP BY ALL
HAVING 2 * known_lines >= line_count
