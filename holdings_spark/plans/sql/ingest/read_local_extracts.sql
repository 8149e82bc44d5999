SELECT id_entrega, num_linea,
       cell['ingestion_year'] AS ingestion_year, cell['ingestion_month'] AS ingestion_month,
       cell['ingestion_day'] AS ingestion_day, cell['id_sistema_cliente'] AS id_sistema_cliente,
       cell['macroactivo'] AS macroactivo, cell['cod_activo'] AS cod_activo, cell['aba'] AS aba,
       cell['cod_perfil_riesgo'] AS cod_perfil_riesgo, cell['cod_banca'] AS cod_banca,
       cell['year'] AS year, cell['month'] AS month
FROM {{good_lines}}
WHERE archivo = 'historico_aba_macroactivos.csv'
