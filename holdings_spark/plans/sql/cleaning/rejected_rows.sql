SELECT moneda, client_text, failure[1] AS failed_column, failure[2] AS failed_text
FROM (
    SELECT 'COP' AS moneda, client_text, failure FROM {{checked_local}}
    UNION ALL
    SELECT 'USD', client_text, failure FROM {{checked_international}}
)
WHERE failure IS NOT NULL
