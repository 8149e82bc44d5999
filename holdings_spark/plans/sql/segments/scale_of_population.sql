-- The mean and deviation of each feature in "population"; no deviation if it is constant.
SELECT list(struct_pack(mean, deviation) ORDER BY axis)
FROM (
    SELECT axis, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM (SELECT unnest([1, 2, 3, 4]) AS axis, unnest(features) AS x FROM population)
    GROUP BY axis
)
