WITH outcomes AS (
    SELECT
        CASE WHEN len(macroactivo) >= 6 AND regexp_full_match(macroactivo, '[0-9]+') THEN 'split_id'
             WHEN regexp_matches(id_sistema_cliente, '^[0-9]')
              AND regexp_matches(id_sistema_cliente, '[A-Za-z]')
              AND NOT contains(id_sistema_cliente, 'E+')
              AND NOT contains(id_sistema_cliente, 'e+') THEN 'glued_id'
             WHEN len(ingestion_day) > 2 THEN 'id_in_day'
             ELSE 'none' END AS damage,
        CASE WHEN {{client_number}} IS NULL OR fecha IS NULL THEN 'rejected'
             WHEN NOT regexp_full_match(new_aba, {{number_pattern}}) THEN 'rejected'
             WHEN new_aba IS NOT NULL AND try_cast(new_aba AS DECIMAL(20, 4)) IS NULL
                 THEN 'rejected'
             WHEN new_cod_activo IN (SELECT cod_activo FROM catalogo_activos) THEN 'position'
             ELSE 'uncatalogued' END AS outcome
    FROM (SELECT *, new_id_sistema AS client_text FROM {{repaired_local}})
)
SELECT damage, count(*) AS n_rows, count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (outcome = 'uncatalogued') AS n_uncatalogued,
       count(*) FILTER (outcome = 'position') AS n_positions
FROM outcomes
GROUP BY damage
