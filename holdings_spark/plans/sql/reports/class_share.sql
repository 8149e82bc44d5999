WITH classes AS (
    SELECT id_sistema_cliente, coalesce(macroactivo, 'Sin clasificar') AS macroactivo,
           coalesce(sum(valor), 0) AS valor
    FROM {{positions_in_range}}
    WHERE moneda = 'COP'
    GROUP BY 1, 2
)
SELECT *, 100 * valor::DOUBLE / nullif(sum(valor) OVER (PARTITION BY id_sistema_cliente), 0) AS pct
FROM classes
