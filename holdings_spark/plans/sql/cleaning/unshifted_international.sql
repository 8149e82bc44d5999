SELECT *
FROM (
    SELECT if(list_contains({{missing_markers}}, COLUMNS(*)), NULL, COLUMNS(*))
    FROM historico_internacional
)
WHERE NOT regexp_matches(tasa_cupon, '[0-9]/[0-9]{2}/[0-9]{4}')
