-- The header and data lines of the expected files, each with its fields and its file's header.
WITH decoded AS (
    SELECT *,
        if(archivo = 'catalogo_activos.csv',
           array_to_string(
               [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(contenido), '..')], ''),
           regexp_replace(try(decode(contenido)), if(num_linea = 1, '^\x{FEFF}', '^'), '')) AS line
    FROM extracto_lineas JOIN {{input_tables}} USING (archivo)
    WHERE num_linea = 1 OR octet_length(contenido) > 0
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM decoded
), split AS (
    SELECT *,
        if(array_to_string(pieces, ',') = line,
           [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces],
           NULL) AS fields
    FROM cut
), headers AS (
    SELECT id_entrega, archivo, [lower(trim(field, ' ')) FOR field IN fields] AS names
    FROM split
    WHERE num_linea = 1
)
SELECT id_entrega, archivo, num_linea, allowed, names,
       [if(list_contains({{missing_markers}}, field), NULL, field) FOR field IN fields] AS cells,
       CASE WHEN headers.archivo IS NULL THEN 'no_header'
            WHEN names IS NULL THEN 'malformed_header'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN NOT list_has_all(allowed, names) THEN 'unknown_column' END AS header_fault,
       CASE WHEN line IS NULL THEN 'encoding'
            WHEN fields IS NULL THEN 'quotes'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
FROM split LEFT JOIN headers USING (id_entrega, archivo)
