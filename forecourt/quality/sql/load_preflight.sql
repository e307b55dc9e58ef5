WITH kept AS (
    SELECT * FROM typed_lines JOIN price_feed USING (line_id) WHERE outcome = 'clean'
)
SELECT line_id, 'cnpj' AS column_name, cnpj_da_revenda AS field_text
FROM kept WHERE length(cnpj) > 14
UNION ALL SELECT line_id, 'regiao', regiao_sigla FROM kept WHERE length(regiao) > 2
UNION ALL SELECT line_id, 'uf', estado_sigla FROM kept WHERE length(uf) > 2
UNION ALL
SELECT line_id, 'valor_venda', valor_de_venda
FROM kept WHERE coalesce(abs(TRY_CAST(price_text AS DECIMAL(38, 3))) >= 10000000, true)
