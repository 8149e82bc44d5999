WITH ids AS (
    SELECT id_sistema_cliente AS id FROM historico_macroactivos
    UNION ALL
    SELECT id_sistema_cliente FROM historico_internacional
), rounded AS (
    SELECT id AS rounded_id, try_cast(id AS DECIMAL(38, 0)) AS shown, count(*) AS n_rows
    FROM ids WHERE regexp_full_match(id, '[1-9]\.[0-9]{5}E\+[0-9]{2}')
    GROUP BY ALL
), complete AS (
    SELECT DISTINCT id::BIGINT AS candidate, ('1' || repeat('0', len(id) - 6))::BIGINT AS unit
    FROM ids WHERE regexp_full_match(id, '[1-9][0-9]{6,17}')
)
SELECT rounded_id, n_rows, count(candidate) AS n_candidates,
       min(candidate) AS min_candidate, max(candidate) AS max_candidate
FROM rounded LEFT JOIN complete ON shown = (candidate + unit // 2) // unit * unit
GROUP BY ALL
