SELECT * EXCLUDE (valor_de_compra) FROM normalised_rows WHERE uf IS NULL
