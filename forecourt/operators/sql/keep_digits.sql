SELECT * EXCLUDE (valor_de_compra) REPLACE (regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj)
FROM renamed_rows
