SELECT cnpj, produto, data_coleta, count(*) AS n_rows, count(DISTINCT valor_venda) AS n_prices,
       min(valor_venda) AS min_price, max(valor_venda) AS max_price,
       count(DISTINCT (ano_ref, semestre_ref)) AS n_periods
FROM clean_rows
WHERE cnpj <> ''
GROUP BY ALL
HAVING count(*) > 1
