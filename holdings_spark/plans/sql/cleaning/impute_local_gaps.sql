WITH counted AS (
    SELECT *,
        count(nullif(new_macroactivo, ''))
            OVER (PARTITION BY new_id_sistema, new_cod_activo, new_macroactivo) AS class_votes,
        count(nullif(new_cod_perfil, ''))
            OVER (PARTITION BY new_id_sistema, new_cod_perfil) AS profile_votes,
        count(nullif(new_cod_banca, ''))
            OVER (PARTITION BY new_id_sistema, new_cod_banca) AS bank_votes,
        coalesce(new_cod_activo, 'NaN') AS ballot,
        count(*) OVER (PARTITION BY new_id_sistema, new_cod_activo) AS asset_votes
    FROM {{distinct_repaired_local}}
), elected AS (
    SELECT *,
        first(nullif(new_macroactivo, '')) OVER (PARTITION BY new_id_sistema, new_cod_activo
            ORDER BY class_votes DESC, new_macroactivo) AS usual_class,
        first(nullif(new_cod_perfil, '')) OVER (PARTITION BY new_id_sistema
            ORDER BY profile_votes DESC, new_cod_perfil) AS usual_profile,
        first(nullif(new_cod_banca, '')) OVER (PARTITION BY new_id_sistema
            ORDER BY bank_votes DESC, new_cod_banca) AS usual_bank,
        first(ballot) OVER (PARTITION BY new_id_sistema
            ORDER BY asset_votes DESC, ballot) AS usual_asset
    FROM counted
)
SELECT new_id_sistema, new_year, new_month, new_ingestion_day,
       coalesce(usual_class, new_macroactivo) AS new_macroactivo,
       coalesce(new_cod_activo, nullif(usual_asset, 'NaN')) AS new_cod_activo,
       new_aba,
       coalesce(usual_profile, new_cod_perfil, '1466') AS new_cod_perfil,
       coalesce(usual_bank, new_cod_banca) AS new_cod_banca
FROM elected
