WITH histories AS (
    SELECT 'COP' AS moneda, false AS is_new, id_sistema_cliente, fecha, aba AS amount
    FROM posiciones_cop
    UNION ALL
    SELECT 'USD', false, id_sistema_cliente, fecha, valor_mercado FROM posiciones_usd
    UNION ALL
    SELECT 'COP', true, id_sistema_cliente, fecha, aba FROM {{clean_local_history}}
    UNION ALL
    SELECT 'USD', true, id_sistema_cliente, fecha, valor_mercado
    FROM {{clean_international_history}}
)
SELECT moneda, id_sistema_cliente, fecha,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER versions = 2 THEN 'replaced' ELSE 'added' END AS action,
       count(*) AS n_rows, sum(amount) AS valor
FROM histories
GROUP BY moneda, id_sistema_cliente, fecha, is_new
WINDOW versions AS (PARTITION BY moneda, id_sistema_cliente, fecha)
QUALIFY is_new = max(is_new) OVER versions
