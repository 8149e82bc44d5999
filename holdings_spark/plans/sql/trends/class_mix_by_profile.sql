WITH classes AS (
    SELECT fecha, perfil_riesgo, coalesce(macroactivo, 'Sin clasificar') AS macroactivo,
           count(DISTINCT id_sistema_cliente) AS n_clients, coalesce(sum(valor), 0) AS valor
    FROM {{portfolio_local}}
    GROUP BY 1, 2, 3
)
SELECT *,
       100 * valor::DOUBLE / nullif(sum(valor) OVER (PARTITION BY fecha, perfil_riesgo), 0) AS pct
FROM classes
