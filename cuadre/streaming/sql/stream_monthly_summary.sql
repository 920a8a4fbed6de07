SELECT region, anio, mes, round_even(sum(amount), 2) AS total_ventas FROM feed_sales GROUP BY ALL
