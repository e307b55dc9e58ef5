SELECT uf, produto, week_start, count(*) AS n_prices, avg(valor_venda) AS mean_price,
       min(valor_venda) AS min_price, max(valor_venda) AS max_price,
       count(*) FILTER (received_at::DATE - week_start >= 14) AS n_late
FROM (SELECT *, date_trunc('week', data_coleta)::DATE AS week_start FROM priced_lines)
GROUP BY ALL
