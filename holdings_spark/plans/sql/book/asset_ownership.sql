WITH holdings AS (
    SELECT moneda, nombre_activo, id_sistema_cliente, coalesce(sum(valor), 0) AS holding
    FROM {{portfolio_current}}
    GROUP BY ALL
)
SELECT moneda, nombre_activo, count(*) AS n_holders, sum(holding) AS valor,
       first(id_sistema_cliente ORDER BY holding DESC, id_sistema_cliente) AS top_client,
       100 * max(holding)::DOUBLE / nullif(valor, 0) AS pct_top_client,
       100 * valor::DOUBLE / nullif(sum(valor) OVER (PARTITION BY moneda), 0) AS pct_currency
FROM holdings
GROUP BY moneda, nombre_activo
