SELECT new_id_sistema, new_year, new_month, new_ingestion_day,
       new_macroactivo, new_cod_activo, new_aba, new_cod_perfil, new_cod_banca, fecha
FROM (SELECT DISTINCT * EXCLUDE (ingestion_month) FROM {{repaired_local}})
