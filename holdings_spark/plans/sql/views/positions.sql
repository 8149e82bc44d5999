-- Positions in both currencies, with every column that some view shows.
SELECT * RENAME (activo AS nombre_activo, aba AS valor), 'COP' AS moneda,
       (SELECT perfil_riesgo FROM cat_perfil_riesgo WHERE cod_perfil_riesgo = cod_perfil)
           AS perfil_riesgo
FROM posiciones_cop
JOIN catalogo_activos USING (cod_activo)
LEFT JOIN catalogo_banca USING (cod_banca)
UNION ALL BY NAME
SELECT * RENAME (simbol AS cod_activo, valor_mercado AS valor), 'USD' AS moneda
FROM posiciones_usd
