-- Each member of a stored segment, with its standardized point and its segment's center.
WITH population AS {{stored_features}}, points AS (
    SELECT id_sistema_cliente, segmento, {{z_scores}} AS z
    FROM (SELECT *, {{scale_of_population}} AS scale FROM population)
), centers AS (
    SELECT segmento, [avg(z[1]), avg(z[2]), avg(z[3]), avg(z[4])] AS center
    FROM points
    GROUP BY segmento
)
SELECT * FROM points JOIN centers USING (segmento)
