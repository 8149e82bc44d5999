SELECT id_sistema_cliente, ingestion_day, macroactivo,
       new_id_sistema, new_year, new_month, new_ingestion_day, fecha
FROM {{repaired_local}}
