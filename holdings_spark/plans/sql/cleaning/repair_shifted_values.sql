SELECT id_sistema_cliente, macroactivo, cod_activo, aba, cod_perfil_riesgo, cod_banca, year,
       new_macroactivo, new_cod_activo, new_aba, new_cod_perfil, new_cod_banca
FROM {{repaired_local}}
