-- The headline of each client of the positions in "selected", which all have the same fecha.
WITH figures AS (
    SELECT id_sistema_cliente,
           coalesce(aum_cop, 0) AS aum_cop,
           coalesce(aum_usd, 0) AS aum_usd,
           coalesce(aum_total, 0) AS aum_total,
           num_activos AS n_activos,
           coalesce(pct_mayor_posicion, 0) AS pct_mayor_posicion,
           coalesce(pct_exposicion_usd, 0) AS pct_usd,
           coalesce(nullif(perfil_riesgo, ''), '—') AS perfil_riesgo,
           coalesce(nullif(banca, ''), '—') AS banca
    FROM {{measures_of_selected}}
)
-- An amount that lies half a unit above an even number goes down, any other half goes up.
SELECT *,
    format('$ {}{:,}', if(aum_cop < 0, '-', ''),
           round(abs(aum_cop))::HUGEINT - (abs(aum_cop) % 2 = 0.5)::INT) AS aum_cop_text,
    format('$ {}{:,}', if(aum_usd < 0, '-', ''),
           round(abs(aum_usd))::HUGEINT - (abs(aum_usd) % 2 = 0.5)::INT) AS aum_usd_text
FROM figures
