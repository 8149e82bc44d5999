-- Distinct dollar rows with their typed values and first failure.
WITH typed AS (
    SELECT *, {{client_number}} AS client, {{date_of_cells}} AS fecha,
        if(regexp_full_match(cantidad, {{number_pattern}}),
           try_cast(cantidad AS DECIMAL(24, 8)), NULL) AS quantity,
        if(regexp_full_match(valor_mercado, {{number_pattern}}),
           try_cast(valor_mercado AS DECIMAL(20, 4)), NULL) AS worth,
        if(regexp_full_match(tasa_cupon, {{number_pattern}}),
           try_cast(tasa_cupon AS DECIMAL(24, 8)), NULL) AS coupon,
        if(regexp_full_match(fecha_vencimiento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND NOT ends_with(fecha_vencimiento, '0000'),
           try_strptime(fecha_vencimiento, '%m/%d/%Y')::DATE, NULL) AS maturity
    FROM (
        SELECT DISTINCT *, id_sistema_cliente AS client_text,
               ingestion_year AS y, ingestion_month AS m, ingestion_day AS d
        FROM {{unshifted_international}}
    )
)
SELECT *,
    CASE WHEN client IS NULL THEN ['id_sistema_cliente', client_text]
         WHEN fecha IS NULL THEN ['fecha', concat(y, '-', m, '-', d)]
         WHEN quantity IS NULL AND cantidad IS NOT NULL THEN ['cantidad', cantidad]
         WHEN worth IS NULL AND valor_mercado IS NOT NULL THEN ['valor_mercado', valor_mercado]
         WHEN maturity IS NULL AND fecha_vencimiento IS NOT NULL
             THEN ['fecha_vencimiento', fecha_vencimiento]
         WHEN coupon IS NULL THEN ['tasa_cupon', tasa_cupon] END AS failure
FROM typed
