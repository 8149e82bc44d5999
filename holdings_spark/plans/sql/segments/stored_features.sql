SELECT id_sistema_cliente, segmento,
       [if(isfinite(feature), feature, 0) FOR feature IN
           [aum_total, num_activos, pct_mayor_posicion, pct_exposicion_usd]] AS features
FROM cliente_segmento
WHERE segmento IS NOT NULL
