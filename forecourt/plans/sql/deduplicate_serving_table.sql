SELECT min(id) AS id, revenda, cnpj, regiao, uf, cidade, produto, data_coleta, valor_venda,
       bandeira, count(*) AS n_copies
FROM served_prices
GROUP BY ALL
