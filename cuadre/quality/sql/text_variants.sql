SELECT column_name, spelling,
       first(spelling) OVER (form ORDER BY transacciones DESC, spelling) AS preferred,
       transacciones, total_ventas
FROM spellings
WINDOW form AS (PARTITION BY column_name, plain)
QUALIFY count(*) OVER form > 1
