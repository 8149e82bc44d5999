SELECT id_sistema_cliente, moneda, fecha AS last_fecha,
       (max(fecha) OVER () - fecha)::INT AS days_absent, balance AS last_valor,
       max(fecha) OVER (PARTITION BY id_sistema_cliente) = max(fecha) OVER () AS still_client
FROM {{balances}}
QUALIFY fecha = max(fecha) OVER (PARTITION BY id_sistema_cliente, moneda) AND days_absent > 0
