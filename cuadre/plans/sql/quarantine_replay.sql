WITH faulty AS (
    SELECT t.*, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number,
           regexp_replace(trim(p.cantidad, ' '), ' [A-Za-z]+$', '') AS units,
           regexp_replace(regexp_replace(trim(p.precio_unitario, ' '), '^\$', ''),
                          ',(\d\d?)$', '.\1') AS price
    FROM typed_csv t JOIN present_fields p ON p.source = 'csv' AND p.row_no = t.row_no
    WHERE p.fecha || p.region || p.producto || p.cantidad || p.precio_unitario IS NOT NULL
      AND (t.cantidad IS NULL OR t.precio_unitario IS NULL)
),
repaired AS (
    SELECT row_no, fecha, region, producto,
           coalesce(cantidad, CASE WHEN regexp_full_match(units, number)
                                    AND try_cast(units AS DECIMAL(38, 18)) % 1 = 0
                                   THEN try_cast(try_cast(units AS DECIMAL(38, 18)) AS BIGINT) END)
               AS cantidad,
           coalesce(precio_unitario, CASE WHEN regexp_full_match(price, number)
                                          THEN try_cast(price AS DECIMAL(18, 4)) END)
               AS precio_unitario
    FROM faulty
),
judged AS (
    SELECT row_no, cantidad, precio_unitario,
           CASE WHEN cantidad IS NULL OR precio_unitario IS NULL THEN 'unrepaired'
                WHEN known OR row_no > min(row_no) OVER (
                    PARTITION BY fecha, region, producto, cantidad, precio_unitario
                ) THEN 'duplicate'
                ELSE 'recovered' END AS outcome
    FROM repaired LEFT JOIN (SELECT DISTINCT * EXCLUDE (row_no), true AS known FROM typed_csv)
         USING (fecha, region, producto, cantidad, precio_unitario)
)
SELECT *,
       if(outcome = 'recovered', cantidad * precio_unitario::DECIMAL(38, 4), 0) AS recovered_amount
FROM judged
