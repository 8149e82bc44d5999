WITH population AS {{current_features}}
SELECT id_sistema_cliente, {{z_scores}} AS z
FROM (SELECT *, {{scale_of_population}} AS scale FROM population)
