SELECT * REPLACE (
    CASE WHEN regexp_full_match(aba, '-?[0-9]+') THEN aba || '.0'
         WHEN regexp_full_match(aba, '-?[0-9]+\.0+') THEN rtrim(aba, '0') || '0'
         WHEN regexp_full_match(aba, '-?[0-9]+\.[0-9]+') THEN rtrim(aba, '0')
         ELSE aba END AS aba)
FROM (
    SELECT if(list_contains({{missing_markers}}, COLUMNS(*)), NULL, COLUMNS(*))
    FROM historico_macroactivos
)
