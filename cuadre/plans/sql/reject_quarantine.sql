WITH incomplete AS (
    SELECT row_no FROM present_fields WHERE source = 'csv'
    EXCEPT
    SELECT row_no FROM present_fields WHERE source = 'csv' AND COLUMNS(*) IS NOT NULL
),
judged AS (
    SELECT row_no,
           nullif(
               min(row_no) OVER (PARTITION BY fecha, region, producto, cantidad, precio_unitario),
               row_no
           ) AS duplicate_of,
           concat_ws(
               ',', if(fecha IS NULL, 'fecha', NULL), if(region IS NULL, 'region', NULL),
               if(producto IS NULL, 'producto', NULL), if(cantidad IS NULL, 'cantidad', NULL),
               if(precio_unitario IS NULL, 'precio_unitario', NULL)
           ) AS null_columns
    FROM typed_csv
)
SELECT row_no,
       CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
            WHEN row_no IN (FROM incomplete) THEN 'missing'
            ELSE 'bad_number' END AS reason,
       duplicate_of, null_columns
FROM judged
WHERE duplicate_of IS NOT NULL OR null_columns <> ''
