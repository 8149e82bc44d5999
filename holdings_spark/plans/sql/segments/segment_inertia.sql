SELECT segmento, count(*) AS n_clients, center[1] AS z_aum_total, center[2] AS z_num_activos,
       center[3] AS z_pct_mayor_posicion, center[4] AS z_pct_exposicion_usd,
       sum(list_distance(z, center) ** 2) AS inercia, sum(inercia) OVER () AS inercia_total
FROM {{stored_points}}
GROUP BY segmento, center
