SELECT * EXCLUDE (aum_cop, aum_usd)
FROM {{client_metrics_history}}
QUALIFY fecha = max(fecha) OVER ()
