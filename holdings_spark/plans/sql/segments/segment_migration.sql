SELECT CASE WHEN earlier.id_sistema_cliente IS NULL THEN 'new'
            WHEN today.id_sistema_cliente IS NULL THEN 'gone' ELSE 'both' END AS status,
       earlier.segmento AS old_segmento, today.segmento AS new_segmento,
       count(*) AS n_clients, coalesce(sum(exact_aum), 0) AS aum_total
FROM cliente_segmento AS earlier FULL JOIN {{assigned_clients}} AS today USING (id_sistema_cliente)
GROUP BY 1, 2, 3
