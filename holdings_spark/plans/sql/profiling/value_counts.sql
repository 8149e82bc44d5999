SELECT table_name, column_name, cell AS cell_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, cell) AS place
FROM {{input_cells}}
WHERE cell IS NOT NULL AND table_name LIKE 'historico%' AND column_name IN (
    'id_sistema_cliente', 'macroactivo', 'cod_activo', 'cod_perfil_riesgo', 'cod_banca',
    'simbol', 'nombre_activo', 'tasa_cupon', 'cantidad', 'fecha_vencimiento')
GROUP BY 1, 2, 3
