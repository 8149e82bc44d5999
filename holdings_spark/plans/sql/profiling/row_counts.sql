SELECT 'historico_macroactivos' AS tabla, count(*) AS total_registros FROM historico_macroactivos
UNION ALL
SELECT 'historico_internacional', count(*) FROM historico_internacional
