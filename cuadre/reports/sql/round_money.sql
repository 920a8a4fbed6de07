SELECT region, anio, mes, sum(amount) AS exact_total, round_even(sum(amount), 2) AS total_ventas
FROM sales
GROUP BY ALL
