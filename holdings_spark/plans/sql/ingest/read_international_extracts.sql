SELECT id_entrega, num_linea,
       cell['ingestion_year'] AS ingestion_year, cell['ingestion_month'] AS ingestion_month,
       cell['ingestion_day'] AS ingestion_day, cell['id_sistema_cliente'] AS id_sistema_cliente,
       cell['simbol'] AS simbol, cell['cusip'] AS cusip, cell['isin'] AS isin,
       cell['nombre_activo'] AS nombre_activo, cell['cantidad'] AS cantidad,
       cell['valor_mercado'] AS valor_mercado, cell['fecha_vencimiento'] AS fecha_vencimiento,
       cell['tasa_cupon'] AS tasa_cupon
FROM {{good_lines}}
WHERE archivo = 'historico_aba_usd_internacional.csv'
