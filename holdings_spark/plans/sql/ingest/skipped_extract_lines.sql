SELECT id_entrega, archivo, coalesce(header_fault, reason) AS reason,
       count(*) FILTER (num_linea <> 1) AS n_lines
FROM {{delivered_lines}}
WHERE header_fault IS NOT NULL OR reason IS NOT NULL
GROUP BY 1, 2, 3
