SELECT id_entrega, archivo, num_linea, reason,
       len(names)::INT AS n_expected, len(cells)::INT AS n_fields
FROM {{delivered_lines}}
WHERE names IS NOT NULL AND reason IS NOT NULL
