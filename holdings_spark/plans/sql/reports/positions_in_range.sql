SELECT * FROM {{positions}} WHERE fecha BETWEEN DATE '2024-01-31' AND DATE '2024-05-31'
