SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY amount DESC, fecha, producto))::INT
           AS position,
       fecha, producto, amount AS venta_total
FROM feed_sales
QUALIFY position <= 10
