WITH means AS (
    SELECT segmento, count(*) AS n_clients, avg(features[1]) AS aum_total,
           avg(features[2]) AS num_activos, avg(features[3]) AS pct_mayor_posicion,
           avg(features[4]) AS pct_exposicion_usd
    FROM {{stored_features}}
    GROUP BY segmento
)
SELECT segmento, n_clients, round_even(COLUMNS(* EXCLUDE (segmento, n_clients)), 2) FROM means
