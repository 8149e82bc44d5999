WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY moneda ORDER BY fecha DESC) AS age
    FROM {{positions}}
    QUALIFY age <= 2
)
SELECT id_sistema_cliente, moneda, nombre_activo,
       coalesce(sum(valor) FILTER (age = 2), 0) AS valor_before,
       coalesce(sum(valor) FILTER (age = 1), 0) AS valor_after,
       valor_after - valor_before AS change,
       CASE WHEN max(age) = 1 THEN 'opened' WHEN min(age) = 2 THEN 'closed'
            ELSE ['down', 'same', 'up'][sign(change) + 2] END AS status
FROM aged
GROUP BY 1, 2, 3
