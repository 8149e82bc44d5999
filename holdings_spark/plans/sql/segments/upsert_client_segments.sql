WITH batch AS {{assigned_clients}}
SELECT * FROM cliente_segmento ANTI JOIN batch USING (id_sistema_cliente)
UNION ALL
SELECT id_sistema_cliente, segmento, features[1], features[2]::INT, features[3], features[4]
FROM batch
