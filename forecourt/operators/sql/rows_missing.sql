SELECT * FROM raw_prices WHERE estado_sigla IS NULL
