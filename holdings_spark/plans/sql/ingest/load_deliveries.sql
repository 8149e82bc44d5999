WITH expected AS (
    SELECT id_entrega,
           unnest((SELECT list(struct_pack(archivo, table_name)) FROM {{input_tables}}),
                  recursive := true)
    FROM (SELECT DISTINCT id_entrega FROM extracto_lineas)
), unsound AS (
    SELECT DISTINCT id_entrega, archivo, true AS is_unsound FROM {{check_catalog_constraints}}
), files AS (
    SELECT id_entrega, archivo, count(header_fault) + count(is_unsound) > 0 AS refused,
           count(*) FILTER (num_linea <> 1 AND reason IS NULL) AS good, count(reason) AS bad
    FROM {{delivered_lines}} LEFT JOIN unsound USING (id_entrega, archivo)
    GROUP BY ALL
)
SELECT id_entrega, archivo, table_name,
       CASE WHEN refused IS NULL THEN 'absent'
            WHEN refused THEN 'refused'
            WHEN max(refused) OVER (PARTITION BY id_entrega) THEN 'held'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', good, 0) AS n_rows, if(status = 'loaded', bad, 0) AS n_bad
FROM expected LEFT JOIN files USING (id_entrega, archivo)
