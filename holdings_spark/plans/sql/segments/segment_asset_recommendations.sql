WITH held AS (
    SELECT DISTINCT id_sistema_cliente, segmento, moneda, nombre_activo
    FROM {{portfolio_current}} JOIN cliente_segmento USING (id_sistema_cliente)
    WHERE segmento IS NOT NULL
), popularity AS (
    SELECT segmento, moneda, nombre_activo, count(*) AS n_holders
    FROM held
    WHERE nombre_activo IS NOT NULL
    GROUP BY ALL
)
SELECT id_sistema_cliente,
       (row_number() OVER (PARTITION BY id_sistema_cliente
                           ORDER BY n_holders DESC, moneda, nombre_activo))::INT AS place,
       segmento, moneda, nombre_activo, n_holders
FROM (SELECT DISTINCT id_sistema_cliente, segmento FROM held)
JOIN popularity USING (segmento)
ANTI JOIN held USING (id_sistema_cliente, moneda, nombre_activo)
QUALIFY place <= 3
