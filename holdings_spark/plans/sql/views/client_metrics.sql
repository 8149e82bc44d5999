WITH selected AS {{portfolio_current}}
SELECT * EXCLUDE (fecha) FROM {{measures_of_selected}}
