WITH unmatched AS (
    SELECT 'cod_activo' AS column_name, cod_activo AS code, *
    FROM posiciones_cop ANTI JOIN catalogo_activos USING (cod_activo)
    UNION ALL
    SELECT 'cod_perfil', cod_perfil, *
    FROM posiciones_cop ANTI JOIN cat_perfil_riesgo ON cod_perfil = cod_perfil_riesgo
    UNION ALL
    SELECT 'cod_banca', cod_banca, *
    FROM posiciones_cop ANTI JOIN catalogo_banca USING (cod_banca)
)
SELECT column_name, code, count(*) AS n_rows, count(DISTINCT id_sistema_cliente) AS n_clients,
       sum(aba) AS aba, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM unmatched
GROUP BY ALL
