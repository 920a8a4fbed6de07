WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * FROM present_fields WHERE source = 'csv')
        UNPIVOT (value FOR column_name IN (fecha, region, producto, cantidad, precio_unitario))
    GROUP BY ALL
),
usable AS (
    SELECT *
    FROM (SELECT count(*) AS loaded, count(COLUMNS(* EXCLUDE (row_no))) FROM typed_csv)
        UNPIVOT (typed FOR column_name IN (fecha, region, producto, cantidad, precio_unitario))
)
SELECT column_name,
       loaded - coalesce(sum(n), 0)::BIGINT AS missing,
       coalesce(sum(n), 0)::BIGINT AS present,
       present - typed AS unusable,
       count(value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM usable LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, loaded, typed
