WITH cells AS (
    SELECT fecha,
        unnest(['id_sistema_cliente', 'ingestion_month', 'ingestion_day', 'macroactivo',
                'cod_activo', 'aba', 'cod_perfil_riesgo', 'cod_banca']) AS column_name,
        unnest([id_sistema_cliente, ingestion_month, ingestion_day, macroactivo,
                cod_activo, aba, cod_perfil_riesgo, cod_banca]) AS was,
        unnest([new_id_sistema, new_month, new_ingestion_day, new_macroactivo,
                new_cod_activo, new_aba, new_cod_perfil, new_cod_banca]) AS became
    FROM {{repaired_local}}
)
SELECT fecha, column_name, count(*) AS n_rows,
       count(*) FILTER (was IS DISTINCT FROM became) AS n_changed,
       count(became) FILTER (was IS NULL) AS n_filled,
       count(*) - count(became) AS n_null
FROM cells
GROUP BY ALL
