SELECT fecha, moneda, macroactivo,
       count(*) AS n_positions, sum(valor) AS valor, max(valor) AS max_valor
FROM {{positions}}
GROUP BY ALL
