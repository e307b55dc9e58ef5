SELECT * EXCLUDE (valor_de_compra)
FROM renamed_rows
WHERE uf IS NOT NULL AND bairro IS NOT NULL AND produto IS NOT NULL AND data_coleta IS NOT NULL
  AND NOT isnan(valor_venda)
