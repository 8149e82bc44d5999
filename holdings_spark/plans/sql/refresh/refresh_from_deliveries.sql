-- Each step gives some table names a new meaning for the statements within it.
WITH labels AS MATERIALIZED (
    SELECT archivo, cell[allowed[1]] AS code, arg_max(cell[allowed[2]], id_entrega) AS label
    FROM {{good_lines}}
    WHERE id_entrega IN (SELECT id_entrega FROM {{load_deliveries}} WHERE status = 'loaded')
    GROUP BY ALL
), loaded AS MATERIALIZED (
    SELECT id_entrega FROM {{load_deliveries}} WHERE status = 'loaded'
), catalogo_activos AS MATERIALIZED (
    SELECT coalesce(code, cod_activo) AS cod_activo, coalesce(label, activo) AS activo
    FROM main.catalogo_activos
    FULL JOIN (FROM labels WHERE archivo = 'catalogo_activos.csv') ON code = cod_activo
), cat_perfil_riesgo AS MATERIALIZED (
    SELECT coalesce(code, cod_perfil_riesgo) AS cod_perfil_riesgo,
           coalesce(label, perfil_riesgo) AS perfil_riesgo
    FROM main.cat_perfil_riesgo
    FULL JOIN (FROM labels WHERE archivo = 'cat_perfil_riesgo.csv') ON code = cod_perfil_riesgo
), catalogo_banca AS MATERIALIZED (
    SELECT coalesce(code, cod_banca) AS cod_banca, coalesce(label, banca) AS banca
    FROM main.catalogo_banca
    FULL JOIN (FROM labels WHERE archivo = 'catalogo_banca.csv') ON code = cod_banca
), historico_macroactivos AS MATERIALIZED (
    FROM main.historico_macroactivos
    UNION ALL
    SELECT * EXCLUDE (id_entrega, num_linea)
    FROM {{read_local_extracts}} SEMI JOIN loaded USING (id_entrega)
), historico_internacional AS MATERIALIZED (
    FROM main.historico_internacional
    UNION ALL
    SELECT * EXCLUDE (id_entrega, num_linea)
    FROM {{read_international_extracts}} SEMI JOIN loaded USING (id_entrega)
), new_pesos AS MATERIALIZED {{clean_local_history}},
new_dollars AS MATERIALIZED {{clean_international_history}},
posiciones_cop AS MATERIALIZED (
    FROM main.posiciones_cop ANTI JOIN new_pesos USING (id_sistema_cliente, fecha)
    UNION ALL
    FROM new_pesos
), posiciones_usd AS MATERIALIZED (
    FROM main.posiciones_usd ANTI JOIN new_dollars USING (id_sistema_cliente, fecha)
    UNION ALL
    FROM new_dollars
), sizes AS (
    SELECT id_sistema_cliente, count(*) AS n_positions FROM {{portfolio_total}} GROUP BY ALL
)
SELECT segments.*, coalesce(n_positions, 0) AS n_positions,
       metrics.id_sistema_cliente IS NOT NULL AS is_current, perfil_riesgo, banca
FROM {{upsert_client_segments}} AS segments
LEFT JOIN sizes USING (id_sistema_cliente)
LEFT JOIN {{client_metrics}} AS metrics USING (id_sistema_cliente)
