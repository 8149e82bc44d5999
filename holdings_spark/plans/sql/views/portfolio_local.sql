SELECT id_sistema_cliente, cod_activo, nombre_activo, macroactivo, valor, moneda,
       cod_perfil, perfil_riesgo, cod_banca, banca,
       ingestion_year, ingestion_month, ingestion_day, fecha
FROM {{positions}}
WHERE moneda = 'COP'
