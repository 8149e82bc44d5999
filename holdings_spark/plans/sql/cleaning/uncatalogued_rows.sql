SELECT id_sistema_cliente, fecha, macroactivo, lost.cod_activo, aba, meant.cod_activo AS likely_code
FROM (FROM posiciones_cop ANTI JOIN catalogo_activos USING (cod_activo)) AS lost
LEFT JOIN catalogo_activos AS meant
    ON meant.cod_activo = regexp_replace(trim(lost.cod_activo, ' '), '\.0+$', '')
