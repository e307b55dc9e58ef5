SELECT * EXCLUDE (valor_de_compra) FROM renamed_rows
