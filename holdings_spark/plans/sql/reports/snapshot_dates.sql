SELECT fecha, (row_number() OVER (ORDER BY fecha))::INT AS place,
       min(fecha) OVER () AS min_fecha, max(fecha) OVER () AS max_fecha,
       count(*) FILTER (moneda = 'COP') AS cop_rows, count(*) FILTER (moneda = 'USD') AS usd_rows
FROM {{positions}}
GROUP BY fecha
