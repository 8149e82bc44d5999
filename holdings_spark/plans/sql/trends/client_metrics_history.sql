WITH selected AS {{portfolio_total}}
SELECT * EXCLUDE (num_macroactivos, num_monedas, perfil_riesgo, banca)
FROM {{measures_of_selected}}
