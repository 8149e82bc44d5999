-- The simple rule that the risk profile model has to beat.
WITH labels AS (
    SELECT id_sistema_cliente, cod_perfil AS label
    FROM posiciones_cop SEMI JOIN cat_perfil_riesgo ON cod_perfil = cod_perfil_riesgo
    WHERE cod_perfil <> '1466'
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY id_sistema_cliente ORDER BY count(*) DESC, label) = 1
), classes AS (
    SELECT id_sistema_cliente, macroactivo
    FROM posiciones_cop
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY id_sistema_cliente
                               ORDER BY count(macroactivo) DESC, macroactivo) = 1
), clients AS (
    SELECT *, CASE WHEN label IS NULL THEN 'unlabeled'
                   WHEN id_sistema_cliente % 5 = 0 THEN 'test' ELSE 'train' END AS role
    FROM classes LEFT JOIN labels USING (id_sistema_cliente)
)
SELECT id_sistema_cliente, role, label,
    coalesce(
        (SELECT peer.label FROM clients AS peer
         WHERE peer.role = 'train' AND peer.macroactivo IS NOT DISTINCT FROM clients.macroactivo
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
        (SELECT peer.label FROM clients AS peer
         WHERE peer.role = 'train'
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS predicted
FROM clients
