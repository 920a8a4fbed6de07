SELECT fecha, region, producto, cantidad, precio_unitario
FROM feed_rows
QUALIFY bool_and(complete) OVER (PARTITION BY batch_id)
