SELECT * FROM {{portfolio_total}} QUALIFY fecha = max(fecha) OVER ()
