SELECT banca, perfil_riesgo, moneda,
       count(DISTINCT id_sistema_cliente) AS n_clients, sum(valor) AS valor
FROM {{composition_pct}} JOIN {{client_metrics}} USING (id_sistema_cliente)
WHERE pct_portafolio >= 60 AND aum_total >= 100000
GROUP BY ALL
