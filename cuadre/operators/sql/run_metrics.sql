SELECT count(*) AS loaded,
       count(*) - count(DISTINCT sale) AS duplicates,
       count(DISTINCT sale) FILTER (NOT complete) AS null_rows,
       count(DISTINCT sale) FILTER (complete) AS clean,
       count(DISTINCT (region, anio, mes)) FILTER (complete) AS summary_rows
FROM described
WHERE source = 'csv'
