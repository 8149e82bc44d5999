WITH counts AS (
    SELECT 'historico_macroactivos' AS tabla,
           (SELECT count(*) FROM historico_macroactivos) AS n_raw,
           (SELECT count(*) FROM {{repaired_local}}) AS n_kept,
           count(*) AS n_distinct,
           count(failure) AS n_rejected,
           count(*) FILTER (failure IS NULL AND activo IS NULL) AS n_uncatalogued
    FROM {{checked_local}} LEFT JOIN catalogo_activos ON new_cod_activo = cod_activo
    UNION ALL
    SELECT 'historico_internacional',
           (SELECT count(*) FROM historico_internacional),
           (SELECT count(*) FROM {{unshifted_international}}),
           count(*), count(failure), 0
    FROM {{checked_international}}
)
SELECT tabla, n_raw AS total_registros, n_raw - n_kept AS n_dropped,
       n_kept - n_distinct AS n_repeats, n_rejected, n_distinct - n_rejected AS n_clean,
       n_uncatalogued, n_clean - n_uncatalogued AS n_positions
FROM counts
