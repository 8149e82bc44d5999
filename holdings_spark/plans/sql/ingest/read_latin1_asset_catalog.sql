SELECT id_entrega, num_linea, cell['cod_activo'] AS cod_activo, cell['activo'] AS activo
FROM {{good_lines}}
WHERE archivo = 'catalogo_activos.csv'
