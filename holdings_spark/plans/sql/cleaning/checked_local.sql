-- Imputed peso rows with their typed values and first failure.
WITH typed AS (
    SELECT *, {{client_number}} AS client, {{date_of_cells}} AS fecha,
        if(regexp_full_match(new_aba, {{number_pattern}}),
           try_cast(new_aba AS DECIMAL(20, 4)), NULL) AS aba
    FROM (
        SELECT *, new_id_sistema AS client_text,
               new_year AS y, new_month AS m, new_ingestion_day AS d
        FROM {{impute_local_gaps}}
    )
)
SELECT *,
    CASE WHEN client IS NULL THEN ['id_sistema_cliente', client_text]
         WHEN fecha IS NULL THEN ['fecha', concat(y, '-', m, '-', d)]
         WHEN aba IS NULL AND new_aba IS NOT NULL THEN ['aba', new_aba] END AS failure
FROM typed
