SELECT uf, produto, date_trunc('month', data_coleta)::DATE AS month_start, count(*) AS n_prices,
       quantile_cont(valor_venda, 0.1) AS p10, quantile_cont(valor_venda, 0.5) AS p50,
       quantile_cont(valor_venda, 0.9) AS p90
FROM priced_rows
GROUP BY ALL
