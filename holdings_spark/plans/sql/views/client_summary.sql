SELECT id_sistema_cliente, moneda,
       count(DISTINCT nombre_activo) AS num_activos, sum(valor) AS total_portafolio
FROM {{portfolio_current}}
GROUP BY ALL
