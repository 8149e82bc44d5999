-- One row per cell of the five input tables, null if it is missing.
WITH records AS (
    SELECT 'historico_macroactivos' AS table_name, to_json(t) AS record
    FROM historico_macroactivos t
    UNION ALL SELECT 'historico_internacional', to_json(t) FROM historico_internacional t
    UNION ALL SELECT 'cat_perfil_riesgo', to_json(t) FROM cat_perfil_riesgo t
    UNION ALL SELECT 'catalogo_activos', to_json(t) FROM catalogo_activos t
    UNION ALL SELECT 'catalogo_banca', to_json(t) FROM catalogo_banca t
), cells AS (
    SELECT table_name, {{date_of_cells}} AS fecha,
           unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell
    FROM (
        SELECT *, record ->> 'ingestion_year' AS y, record ->> 'ingestion_month' AS m,
               record ->> 'ingestion_day' AS d
        FROM records
    )
)
SELECT * REPLACE (if(list_contains({{missing_markers}}, cell), NULL, cell) AS cell) FROM cells
