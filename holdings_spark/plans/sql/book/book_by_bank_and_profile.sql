SELECT level,
       if(level IN ('both', 'banca'), banca, NULL) AS banca,
       if(level IN ('both', 'perfil'), perfil_riesgo, NULL) AS perfil_riesgo,
       count(*) AS n_clients,
       coalesce(sum(aum_cop), 0) AS aum_cop, coalesce(sum(aum_usd), 0) AS aum_usd
FROM (SELECT *, unnest(['both', 'banca', 'perfil', 'total']) AS level FROM {{client_metrics}})
GROUP BY 1, 2, 3
