SELECT y AS ingestion_year, m AS ingestion_month, d AS ingestion_day, client AS id_sistema_cliente,
       new_macroactivo AS macroactivo, new_cod_activo AS cod_activo, aba,
       new_cod_perfil AS cod_perfil, new_cod_banca AS cod_banca, y AS year, m AS month, fecha
FROM {{checked_local}}
WHERE failure IS NULL
