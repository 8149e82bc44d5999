SELECT id_sistema_cliente, row_number() OVER (ORDER BY id_sistema_cliente) AS place
FROM {{positions}}
GROUP BY id_sistema_cliente
