WITH records AS (
    SELECT row_no AS file_id, (fecha, region, producto, cantidad, precio_unitario) AS sale,
           cantidad * precio_unitario::DECIMAL(38, 4) AS amount,
           fecha || region || producto || amount IS NOT NULL AS complete
    FROM typed_fields WHERE source = 'files'
),
credited AS (
    SELECT file_id, complete, amount,
           complete AND row_number() OVER (PARTITION BY sale ORDER BY received_at, file_id) = 1
               AS new
    FROM records JOIN ventas_files USING (file_id)
)
SELECT file_id, if(status = 'ok', 'loaded', status) AS status, count(complete) AS records,
       count(*) FILTER (NOT complete) AS null_rows, count(*) FILTER (new) AS new_sales,
       count(*) FILTER (complete AND NOT new) AS already_known,
       coalesce(sum(amount) FILTER (new), 0) AS new_total
FROM file_verdicts LEFT JOIN credited USING (file_id)
GROUP BY ALL
