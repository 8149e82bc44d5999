WITH holdings AS (
    SELECT id_sistema_cliente, nombre_activo, coalesce(sum(valor), 0) AS valor
    FROM {{positions_in_range}}
    WHERE moneda = 'USD'
    GROUP BY ALL
)
SELECT id_sistema_cliente,
       (row_number() OVER (PARTITION BY id_sistema_cliente ORDER BY valor, nombre_activo))::INT
           AS place,
       nombre_activo, valor
FROM holdings
