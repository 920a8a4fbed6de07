SELECT min(row_no) AS row_no, fecha, region, producto, cantidad, precio_unitario,
       count(*) - 1 AS removed
FROM typed_csv
GROUP BY ALL
