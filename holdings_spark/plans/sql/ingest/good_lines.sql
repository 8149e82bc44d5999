-- The lines that can be read, with their cells in a map by column name.
SELECT *, map(names, list_resize(cells, len(names))) AS cell
FROM {{delivered_lines}}
WHERE num_linea <> 1 AND header_fault IS NULL AND reason IS NULL
