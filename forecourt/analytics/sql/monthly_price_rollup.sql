SELECT CASE grouping(regiao, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'country' END
           AS area_level,
       regiao, uf, produto, date_trunc('month', data_coleta)::DATE AS month_start,
       count(*) AS n_prices, count(DISTINCT nullif(cnpj, '')) AS n_stations,
       avg(valor_venda) AS mean_price, min(valor_venda) AS min_price, max(valor_venda) AS max_price
FROM priced_rows
GROUP BY produto, month_start, ROLLUP (regiao, uf)
