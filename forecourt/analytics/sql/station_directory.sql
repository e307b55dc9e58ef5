SELECT cnpj,
       any_value(revenda ORDER BY data_coleta DESC, revenda) AS revenda,
       any_value(uf ORDER BY data_coleta DESC, uf) AS uf,
       any_value(cidade ORDER BY data_coleta DESC, cidade) AS cidade,
       any_value(bairro ORDER BY data_coleta DESC, bairro) AS bairro,
       any_value(cep ORDER BY data_coleta DESC, cep) AS cep,
       any_value(bandeira ORDER BY data_coleta DESC, bandeira) AS bandeira,
       min(data_coleta) AS first_seen, max(data_coleta) AS last_seen, count(*) AS n_rows,
       count(DISTINCT produto) AS n_products
FROM clean_rows
WHERE cnpj <> ''
GROUP BY cnpj
