SELECT table_name, fecha, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing
FROM {{input_cells}}
WHERE table_name LIKE 'historico%'
GROUP BY ALL
