SELECT id_sistema_cliente, z[1] AS z_aum_total, z[2] AS z_num_activos,
       z[3] AS z_pct_mayor_posicion, z[4] AS z_pct_exposicion_usd
FROM {{current_points}}
