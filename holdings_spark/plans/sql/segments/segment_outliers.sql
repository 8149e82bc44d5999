WITH farthest AS (
    SELECT segmento AS own, id_sistema_cliente, z AS point, list_distance(z, center) AS distance,
           row_number() OVER (PARTITION BY own ORDER BY distance DESC, id_sistema_cliente) AS place
    FROM {{stored_points}}
    QUALIFY place <= 20
)
SELECT own AS segmento, place::INT AS place, id_sistema_cliente, distance,
       {{nearest_segment}} AS nearest_segmento
FROM farthest
