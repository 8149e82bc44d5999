WITH chosen AS (
    SELECT DISTINCT id_sistema_cliente FROM {{client_range_positions}}
), selected AS (
    SELECT * REPLACE (NULL AS fecha) FROM {{positions_in_range}}
), panels AS (
    SELECT id_sistema_cliente, 'cards' AS panel, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['aum_cop_text', 'aum_usd_text', 'n_activos', 'perfil_riesgo', 'banca']) AS label,
           unnest([aum_cop_text, aum_usd_text, n_activos::TEXT, perfil_riesgo, banca]) AS shown
    FROM {{headline_of_selected}}
    UNION ALL BY NAME
    SELECT *, 'classes' AS panel,
           (row_number() OVER (PARTITION BY id_sistema_cliente ORDER BY macroactivo))::INT AS place
    FROM {{class_share}}
    UNION ALL BY NAME
    SELECT *, 'usd' AS panel, nombre_activo AS label FROM {{usd_holdings_sorted}}
    UNION ALL BY NAME
    SELECT *, 'top' AS panel, nombre_activo AS label, valor_total AS valor, valor_text AS shown
    FROM {{top_local_assets}}
)
SELECT panel, place, label, cod_activo, macroactivo, valor, pct, shown
FROM panels JOIN chosen USING (id_sistema_cliente)
