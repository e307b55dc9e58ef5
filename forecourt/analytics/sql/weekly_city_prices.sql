SELECT uf, cidade, produto, date_trunc('week', data_coleta)::DATE AS week_start,
       count(*) AS n_prices, count(DISTINCT nullif(cnpj, '')) AS n_stations,
       avg(valor_venda) AS mean_price, min(valor_venda) AS min_price,
       max(valor_venda) AS max_price, stddev_samp(valor_venda) AS stddev_price
FROM priced_rows
GROUP BY ALL
