WITH clients AS (
    SELECT banca, moneda, id_sistema_cliente, coalesce(total_portafolio, 0) AS valor
    FROM {{client_summary}} JOIN {{client_metrics}} USING (id_sistema_cliente)
)
SELECT banca, moneda,
       (row_number() OVER (book ORDER BY valor DESC, id_sistema_cliente))::INT AS place,
       id_sistema_cliente, valor, 100 * valor::DOUBLE / nullif(sum(valor) OVER book, 0) AS pct
FROM clients
WINDOW book AS (PARTITION BY banca, moneda)
QUALIFY place <= 10
