WITH RECURSIVE securities AS (
    SELECT 'cusip:' || cusip AS by_cusip, 'isin:' || isin AS by_isin FROM posiciones_usd
), links AS (
    SELECT by_cusip AS here, by_isin AS there FROM securities
    UNION
    SELECT by_isin, by_cusip FROM securities
), reachable AS (
    SELECT here AS node, here AS reached FROM links WHERE here IS NOT NULL
    UNION
    SELECT node, there FROM reachable JOIN links ON reached = here WHERE there IS NOT NULL
), members AS (
    SELECT node, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY node
), usage AS (
    SELECT group_id, count(*) AS group_rows
    FROM securities JOIN members ON node = coalesce(by_cusip, by_isin)
    GROUP BY group_id
)
SELECT split_part(node, ':', 1) AS id_type, node[len(id_type) + 2:] AS identifier,
       group_id, group_size, group_rows
FROM members JOIN usage USING (group_id)
