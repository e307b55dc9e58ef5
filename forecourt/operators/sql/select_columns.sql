SELECT revenda, cnpj_da_revenda, regiao_sigla, estado_sigla, municipio, bairro, cep, produto,
       data_da_coleta, valor_de_venda, unidade_de_medida, bandeira, ano_ref, semestre_ref
FROM raw_prices
