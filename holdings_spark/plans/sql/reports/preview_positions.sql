SELECT (row_number() OVER (ORDER BY id_sistema_cliente, fecha, moneda, nombre_activo, valor))::INT
           AS place,
       id_sistema_cliente, fecha, moneda, nombre_activo, valor
FROM {{positions}}
QUALIFY place <= 5
