SELECT id_sistema_cliente, aum_total AS exact_aum,
       [coalesce(feature, 0) FOR feature IN
           [aum_total::DOUBLE, num_activos, pct_mayor_posicion, pct_exposicion_usd]] AS features
FROM {{client_metrics}}
