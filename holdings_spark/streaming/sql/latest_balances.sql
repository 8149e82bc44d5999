SELECT id_sistema_cliente, moneda, dates[1] AS fecha, amounts[1] AS valor,
       dates[2] AS previous_fecha, amounts[2] AS previous_valor, amounts[1] - amounts[2] AS change
FROM (
    SELECT id_sistema_cliente, moneda, list(fecha ORDER BY fecha DESC) AS dates,
           list(coalesce(balance, 0) ORDER BY fecha DESC) AS amounts
    FROM {{balances}}
    GROUP BY ALL
)
