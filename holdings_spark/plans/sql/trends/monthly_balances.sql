WITH months AS (
    SELECT id_sistema_cliente, moneda, date_trunc('month', fecha)::DATE AS month_start,
           count(*) AS n_dates, avg(coalesce(balance, 0)) AS average,
           last(coalesce(balance, 0) ORDER BY fecha) AS closing
    FROM {{balances}}
    GROUP BY ALL
)
SELECT this.*, this.closing - earlier.closing AS change
FROM months AS this
LEFT JOIN months AS earlier
    ON (earlier.id_sistema_cliente, earlier.moneda) = (this.id_sistema_cliente, this.moneda)
   AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
