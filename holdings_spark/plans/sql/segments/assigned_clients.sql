WITH population AS {{stored_features}}, points AS (
    SELECT *, {{z_scores}} AS point
    FROM (SELECT *, {{scale_of_population}} AS scale FROM {{current_features}})
)
SELECT id_sistema_cliente, exact_aum, features, {{nearest_segment}} AS segmento FROM points
