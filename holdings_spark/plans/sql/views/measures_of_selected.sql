-- The measures of each client and date of the positions in "selected".
WITH voted AS (
    SELECT *,
        count(perfil_riesgo) OVER (PARTITION BY id_sistema_cliente, fecha, perfil_riesgo)
            AS profiles,
        count(banca) OVER (PARTITION BY id_sistema_cliente, fecha, banca) AS banks
    FROM selected
)
SELECT id_sistema_cliente, fecha,
       sum(if(moneda = 'COP', valor, 0)) AS aum_cop,
       sum(if(moneda = 'USD', valor, 0)) AS aum_usd,
       sum(valor) AS aum_total,
       count(DISTINCT nombre_activo) AS num_activos,
       count(DISTINCT macroactivo) AS num_macroactivos,
       count(DISTINCT moneda) AS num_monedas,
       100 * max(valor)::DOUBLE / nullif(aum_total, 0) AS pct_mayor_posicion,
       100 * aum_usd::DOUBLE / nullif(aum_total, 0) AS pct_exposicion_usd,
       first(perfil_riesgo ORDER BY profiles DESC, perfil_riesgo) AS perfil_riesgo,
       first(banca ORDER BY banks DESC, banca) AS banca
FROM voted
GROUP BY id_sistema_cliente, fecha
