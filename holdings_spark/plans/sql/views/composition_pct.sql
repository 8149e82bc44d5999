-- DuckDB divides decimals as doubles, so the rounding is done in whole numbers.
WITH units AS (
    SELECT *, (valor * 10000)::HUGEINT AS part,
           nullif(sum(part) OVER (PARTITION BY id_sistema_cliente, moneda), 0) AS whole
    FROM {{asset_composition}}
)
SELECT * EXCLUDE (part, whole),
       (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))
           ::DECIMAL(35, 0) * 0.01 AS pct_portafolio
FROM units
