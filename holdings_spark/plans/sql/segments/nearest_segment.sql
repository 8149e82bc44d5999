-- The stored segment whose center is nearest to the column "point".
SELECT first(segmento ORDER BY list_distance(point, center), segmento)
FROM (SELECT DISTINCT segmento, center FROM {{stored_points}})
