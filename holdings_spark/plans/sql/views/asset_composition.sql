SELECT id_sistema_cliente, moneda, macroactivo, nombre_activo, sum(valor) AS valor
FROM {{portfolio_current}}
GROUP BY ALL
