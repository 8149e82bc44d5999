WITH ranked AS (
    SELECT id_sistema_cliente,
           (row_number() OVER (PARTITION BY id_sistema_cliente
               ORDER BY sum(valor) DESC, cod_activo, macroactivo))::INT AS place,
           cod_activo, nombre_activo, macroactivo, sum(valor) AS valor_total,
           round(abs(valor_total) * 100)::HUGEINT - (abs(valor_total) % 0.02 = 0.005)::INT AS cents
    FROM {{positions_in_range}}
    WHERE moneda = 'COP'
    GROUP BY id_sistema_cliente, cod_activo, nombre_activo, macroactivo
)
SELECT * EXCLUDE (cents) REPLACE (coalesce(macroactivo, '—') AS macroactivo),
       format('$ {}{:,}.{:02d}', if(valor_total < 0, '-', ''), cents // 100, cents % 100)
           AS valor_text
FROM ranked
WHERE place <= 5
