WITH
-- Delivered files, split into records and fields.
file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_extract_all(
                   regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
               ) AS lines
        FROM ventas_files
    )
),
file_records AS (
    SELECT file_id, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
    FROM file_lines
),
file_verdicts AS (
    SELECT f.file_id, h.fields AS header,
           array_to_string(
               [name FOR name IN ['fecha', 'region', 'producto', 'cantidad', 'precio_unitario']
                IF NOT list_contains(h.fields, name)], ','
           ) AS missing_columns,
           count(r.fields) AS records,
           count(*) FILTER (len(r.fields) < len(h.fields)) AS short_records,
           count(*) FILTER (len(r.fields) > len(h.fields)) AS long_records,
           CASE WHEN NOT f.is_utf8 THEN 'bad_encoding'
                WHEN header IS NULL THEN 'empty'
                WHEN missing_columns <> '' THEN 'missing_column'
                WHEN long_records > 0 THEN 'long_record'
                ELSE 'ok' END AS status
    FROM (SELECT file_id, try(decode(content)) IS NOT NULL AS is_utf8 FROM ventas_files) f
    LEFT JOIN file_records h ON h.file_id = f.file_id AND h.line_no = 1
    LEFT JOIN file_records r ON r.file_id = f.file_id AND r.line_no > 1
    GROUP BY f.file_id, f.is_utf8, h.fields
),
file_fields AS (
    SELECT file_id,
           fields[list_position(header, 'fecha')] AS fecha,
           fields[list_position(header, 'region')] AS region,
           fields[list_position(header, 'producto')] AS producto,
           fields[list_position(header, 'cantidad')] AS cantidad,
           fields[list_position(header, 'precio_unitario')] AS precio_unitario
    FROM file_records JOIN file_verdicts USING (file_id)
    WHERE status = 'ok' AND line_no > 1
),
-- Text records of both kinds without missing-value tokens, then typed.
present_fields AS NOT MATERIALIZED (
    SELECT source, row_no,
           CASE WHEN COLUMNS(* EXCLUDE (source, row_no)) NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN COLUMNS(* EXCLUDE (source, row_no)) END
    FROM (SELECT 'csv' AS source, * FROM ventas_csv UNION ALL SELECT 'files', * FROM file_fields)
),
typed_fields AS NOT MATERIALIZED (
    SELECT source, row_no, fecha, region, producto,
           CASE WHEN regexp_full_match(cantidad, number)
                 AND try_cast(cantidad AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(cantidad AS DECIMAL(38, 18)) AS BIGINT) END AS cantidad,
           CASE WHEN regexp_full_match(precio_unitario, number)
                THEN try_cast(precio_unitario AS DECIMAL(18, 4)) END AS precio_unitario
    FROM (SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number FROM present_fields)
),
typed_csv AS (SELECT * EXCLUDE (source) FROM typed_fields WHERE source = 'csv'),
-- The rows of every input, with what follows from their five values.
described AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_matches(fecha, '^\d{4}-\d\d-\d\d($|[ T])') AND fecha NOT LIKE '0000%'
                THEN try_cast(left(fecha, 10) AS DATE) END AS sale_day,
           year(sale_day)::INT AS anio,
           month(sale_day)::INT AS mes,
           cantidad * precio_unitario::DECIMAL(38, 4) AS amount,
           fecha IS NOT NULL AND region IS NOT NULL AND producto IS NOT NULL
               AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL AS complete,
           (fecha, region, producto, cantidad, precio_unitario) AS sale
    FROM (
        SELECT 'raw' AS source, * FROM ventas_raw
        UNION ALL BY NAME SELECT 'snapshots' AS source, * FROM ventas_snapshots
        UNION ALL BY NAME SELECT 'feed' AS source, * FROM ventas_feed
        UNION ALL BY NAME SELECT * EXCLUDE (row_no) FROM typed_fields
    )
),
-- Clean sales and the reports that several statements start from.
sales AS (SELECT DISTINCT * FROM described WHERE source = 'raw' AND complete),
dated_sales AS (SELECT * FROM sales WHERE sale_day IS NOT NULL),
purchases AS (SELECT * FROM sales WHERE cantidad > 0 AND precio_unitario > 0),
snapshot_rows AS (SELECT * FROM described WHERE source = 'snapshots'),
snapshot_sales AS (SELECT DISTINCT * FROM snapshot_rows WHERE complete),
mornings AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM ventas_snapshots)
),
feed_rows AS (SELECT * FROM described WHERE source = 'feed'),
feed_sales AS (
    SELECT * FROM feed_rows
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY received_at) = 1
),
monthly_report AS (
    SELECT region, anio, mes, round_even(sum(amount), 2) AS total_ventas FROM sales GROUP BY ALL
),
snapshot_reports AS (
    SELECT snapshot_date, region, anio, mes, round_even(sum(amount), 2) AS total_ventas
    FROM snapshot_sales
    GROUP BY ALL
),
spellings AS (
    SELECT column_name, spelling, count(*) AS transacciones, sum(amount) AS total_ventas,
           trim(regexp_replace(lower(strip_accents(spelling)), '[\s\pZ]+', ' ', 'g')) AS plain
    FROM sales UNPIVOT (spelling FOR column_name IN (region, producto))
    GROUP BY column_name, spelling
)
