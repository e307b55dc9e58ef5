SELECT * EXCLUDE (valor_de_compra) REPLACE (
    CASE WHEN regexp_full_match(data_coleta, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
          AND data_coleta NOT LIKE '%/0000'
         THEN try_strptime(data_coleta, '%d/%m/%Y')::DATE END AS data_coleta
)
FROM renamed_rows
