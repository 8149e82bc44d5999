SELECT id_sistema_cliente, year(fecha_vencimiento)::INT AS maturity_year, count(*) AS n_positions,
       coalesce(sum(valor_mercado), 0) AS valor,
       sum(valor) OVER (PARTITION BY id_sistema_cliente ORDER BY maturity_year) AS running_valor,
       sum(tasa_cupon::DOUBLE * valor_mercado) FILTER (valor_mercado > 0)
           / sum(valor_mercado) FILTER (valor_mercado > 0 AND tasa_cupon IS NOT NULL) AS coupon,
       min(fecha_vencimiento) AS first_maturity
FROM posiciones_usd
WHERE fecha = (SELECT max(fecha) FROM posiciones_usd) AND fecha_vencimiento IS NOT NULL
GROUP BY 1, 2
