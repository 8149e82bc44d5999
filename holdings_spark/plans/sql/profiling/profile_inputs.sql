WITH declared AS (
    SELECT table_name, unnest(allowed) AS column_name, len(allowed)::INT AS n_columns
    FROM {{input_tables}}
)
SELECT table_name, column_name, count(cells.table_name) AS n_rows, n_columns,
       count(cell) AS non_null, n_rows - non_null AS n_missing,
       CASE WHEN n_rows = 0 OR bool_or(NOT regexp_full_match(cell, {{number_pattern}})) THEN 'text'
            WHEN n_missing > 0 OR bool_or(regexp_matches(cell, '[.eE]')) THEN 'float'
            ELSE 'integer' END AS inferred_type
FROM declared LEFT JOIN {{input_cells}} AS cells USING (table_name, column_name)
GROUP BY table_name, column_name, n_columns
