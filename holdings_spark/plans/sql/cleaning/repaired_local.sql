-- Every peso row that has a client, with its repaired cells.
WITH repaired AS (
    SELECT *,
        regexp_extract(id_sistema_cliente, '^[0-9]+') AS digits,
        concat(
            if(digits <> '' AND regexp_matches(id_sistema_cliente, '[A-Za-z]')
                   AND NOT contains(id_sistema_cliente, 'E+')
                   AND NOT contains(id_sistema_cliente, 'e+'),
               digits, id_sistema_cliente),
            if(len(ingestion_day) > 2, ingestion_day, ''),
            if(len(macroactivo) >= 6 AND regexp_full_match(macroactivo, '[0-9]+'), macroactivo, '')
        ) AS new_id_sistema,
        ingestion_year AS new_year,
        coalesce(ingestion_month, month) AS new_month,
        if(len(ingestion_day) <= 2, ingestion_day, '1') AS new_ingestion_day,
        CASE WHEN digits <> '' AND id_sistema_cliente = digits || 'FICs' THEN 'FICs'
             WHEN digits <> '' AND id_sistema_cliente = digits || 'Renta Variable'
                 THEN 'Renta Variable'
             WHEN cod_activo IN ('FICs', 'Renta Variable') THEN cod_activo
             ELSE macroactivo END AS new_macroactivo,
        CASE WHEN starts_with(macroactivo, '10') AND len(macroactivo) <= 6 THEN macroactivo
             WHEN starts_with(aba, '10') AND len(aba) <= 6 THEN aba
             WHEN cod_activo = '10007' OR aba = '10007.0' THEN '1007'
             ELSE cod_activo END AS new_cod_activo,
        CASE WHEN len(cod_activo) > 6 AND regexp_full_match(cod_activo, '[0-9.]+') THEN cod_activo
             WHEN len(cod_perfil_riesgo) > 6 THEN cod_perfil_riesgo
             ELSE aba END AS new_aba,
        CASE WHEN cod_perfil_riesgo = 'PN' THEN ''
             WHEN starts_with(cod_banca, '14') THEN cod_banca
             WHEN starts_with(aba, '14') AND len(aba) <= 6 THEN aba
             ELSE cod_perfil_riesgo END AS new_cod_perfil,
        CASE WHEN len(year) = 2 THEN year
             WHEN len(cod_perfil_riesgo) = 2 THEN cod_perfil_riesgo
             ELSE cod_banca END AS new_cod_banca
    FROM {{normalize_local_cells}}
    WHERE id_sistema_cliente IS NOT NULL
)
SELECT * EXCLUDE (digits, y, m, d), {{date_of_cells}} AS fecha
FROM (SELECT *, new_year AS y, new_month AS m, new_ingestion_day AS d FROM repaired)
