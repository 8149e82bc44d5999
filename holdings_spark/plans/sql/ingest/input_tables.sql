-- The five input tables, with their files and columns.
SELECT * FROM (VALUES
    ('cat_perfil_riesgo', 'cat_perfil_riesgo.csv', ['cod_perfil_riesgo', 'perfil_riesgo']),
    ('catalogo_activos', 'catalogo_activos.csv', ['cod_activo', 'activo']),
    ('catalogo_banca', 'catalogo_banca.csv', ['cod_banca', 'banca']),
    ('historico_macroactivos', 'historico_aba_macroactivos.csv',
     (SELECT list(column_name) FROM (DESCRIBE historico_macroactivos))),
    ('historico_internacional', 'historico_aba_usd_internacional.csv',
     (SELECT list(column_name) FROM (DESCRIBE historico_internacional)))
) AS inputs (table_name, archivo, allowed)
