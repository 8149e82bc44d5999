SELECT id_sistema_cliente, fecha, moneda, nombre_activo, macroactivo, valor
FROM {{positions_in_range}}
WHERE id_sistema_cliente = (
    SELECT id_sistema_cliente FROM {{positions}} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
