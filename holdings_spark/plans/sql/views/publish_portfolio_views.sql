WITH published AS (
    SELECT 1 AS number, id_sistema_cliente AS client, valor FROM {{portfolio_local}}
    UNION ALL SELECT 2, id_sistema_cliente, valor FROM {{portfolio_international}}
    UNION ALL SELECT 3, id_sistema_cliente, valor FROM {{portfolio_total}}
    UNION ALL SELECT 4, id_sistema_cliente, valor FROM {{portfolio_current}}
    UNION ALL SELECT 5, id_sistema_cliente, total_portafolio FROM {{client_summary}}
    UNION ALL SELECT 6, id_sistema_cliente, valor FROM {{asset_composition}}
    UNION ALL SELECT 7, id_sistema_cliente, valor FROM {{composition_pct}}
    UNION ALL SELECT 8, id_sistema_cliente, aum_total FROM {{client_metrics}}
), names (number, view_name) AS (
    VALUES (1, 'vw_portafolio_local'), (2, 'vw_portafolio_internacional'),
           (3, 'vw_portafolio_total'), (4, 'vw_portafolio_actual'), (5, 'vw_resumen_cliente'),
           (6, 'vw_composicion_activos'), (7, 'vw_composicion_pct'), (8, 'vw_metricas_cliente')
)
SELECT view_name, count(client) AS n_rows, count(DISTINCT client) AS n_clients, sum(valor) AS total
FROM names LEFT JOIN published USING (number)
GROUP BY ALL
