WITH entries AS (
    SELECT id_entrega, archivo, num_linea, cell[allowed[1]] AS code, cell[allowed[2]] AS label,
           count(code) OVER (PARTITION BY id_entrega, archivo, code) AS copies
    FROM {{good_lines}}
    WHERE archivo LIKE 'cat%'
)
SELECT id_entrega, archivo, num_linea, 'missing_code' AS violation, code
FROM entries WHERE code IS NULL
UNION ALL
SELECT id_entrega, archivo, num_linea, 'missing_label', code FROM entries WHERE label IS NULL
UNION ALL
SELECT id_entrega, archivo, num_linea, 'repeated_code', code FROM entries WHERE copies > 1
