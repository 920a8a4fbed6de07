SELECT file_id, file_name, received_at,
       first(file_id) OVER (same_bytes ORDER BY received_at, file_id) AS first_file_id,
       count(*) OVER same_bytes AS deliveries
FROM ventas_files
WHERE octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY content)
QUALIFY file_id <> first_file_id
