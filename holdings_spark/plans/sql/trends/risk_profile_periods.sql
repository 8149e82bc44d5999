WITH daily AS (
    SELECT id_sistema_cliente, fecha, cod_perfil, perfil_riesgo
    FROM posiciones_cop JOIN cat_perfil_riesgo ON cod_perfil = cod_perfil_riesgo
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY id_sistema_cliente, fecha
                               ORDER BY count(*) DESC, cod_perfil) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_sistema_cliente ORDER BY fecha)
            - row_number() OVER (PARTITION BY id_sistema_cliente, cod_perfil ORDER BY fecha) AS run
    FROM daily
)
SELECT id_sistema_cliente, min(fecha) AS valid_from,
       lead(min(fecha)) OVER (PARTITION BY id_sistema_cliente ORDER BY min(fecha)) AS valid_to,
       cod_perfil, perfil_riesgo, count(*) AS n_dates
FROM runs
GROUP BY id_sistema_cliente, cod_perfil, perfil_riesgo, run
