SELECT * EXCLUDE (valor_de_compra)
FROM clean_rows
WHERE (SELECT count(data_coleta) FROM normalised_rows)
    = (SELECT count(data_da_coleta) FROM raw_prices)
