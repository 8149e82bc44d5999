SELECT * FROM {{portfolio_total}} WHERE moneda = 'USD'
