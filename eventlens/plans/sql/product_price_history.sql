SELECT * FROM {{price_periods}}
