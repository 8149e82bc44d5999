SELECT id_sistema_cliente, moneda, fecha, sum(valor) AS balance FROM {{positions}} GROUP BY ALL
