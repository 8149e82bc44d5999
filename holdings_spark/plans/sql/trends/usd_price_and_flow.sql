WITH lots AS (
    SELECT *, coalesce(group_id, 'name:' || nombre_activo) AS security
    FROM posiciones_usd
    LEFT JOIN {{security_identity_groups}}
        ON id_type = if(cusip IS NULL, 'isin', 'cusip') AND identifier = coalesce(cusip, isin)
), daily AS (
    SELECT id_sistema_cliente, security, dense_rank() OVER (ORDER BY fecha DESC) AS age,
           sum(valor_mercado) AS worth,
           sum(cantidad) FILTER (valor_mercado IS NOT NULL) AS units,
           if(security IS NOT NULL AND units > 0
                  AND count(valor_mercado) FILTER (cantidad IS NULL) = 0,
              worth / units, NULL) AS price
    FROM lots
    GROUP BY id_sistema_cliente, security, fecha
    QUALIFY age <= 2
), repriced AS (
    SELECT *, lag(price) OVER (PARTITION BY id_sistema_cliente, security ORDER BY age) AS later
    FROM daily
)
SELECT id_sistema_cliente,
       coalesce(sum(worth) FILTER (age = 2), 0) AS valor_before,
       coalesce(sum(worth) FILTER (age = 1), 0) AS valor_after,
       coalesce(sum(units * (later - price)), 0) AS price_effect,
       valor_after - valor_before - price_effect AS net_flow
FROM repriced
GROUP BY id_sistema_cliente
