WITH selected AS (SELECT * REPLACE (NULL AS fecha) FROM {{portfolio_total}})
SELECT * FROM {{headline_of_selected}}
