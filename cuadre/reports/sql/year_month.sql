SELECT fecha, count(*) AS loaded, anio, mes FROM described WHERE source = 'raw' GROUP BY ALL
