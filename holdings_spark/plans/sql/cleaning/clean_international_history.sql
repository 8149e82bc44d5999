SELECT ingestion_year, ingestion_month, ingestion_day, client AS id_sistema_cliente,
       coalesce(simbol, 'Desconocido') AS simbol, cusip, isin, nombre_activo, quantity AS cantidad,
       worth AS valor_mercado, maturity AS fecha_vencimiento, coupon AS tasa_cupon, fecha
FROM {{checked_international}}
WHERE failure IS NULL
