WITH offers AS (
    SELECT uf, cnpj, produto, data_coleta, arg_max(valor_venda, id) AS price
    FROM station_prices GROUP BY ALL
)
SELECT uf, date_trunc('month', data_coleta)::DATE AS month_start, count(*) AS n_pairs,
       avg(e.price::DOUBLE / g.price::DOUBLE) AS mean_ratio,
       count(*) FILTER (e.price <= 0.7 * g.price) AS n_ethanol_better
FROM offers e JOIN offers g USING (uf, cnpj, data_coleta)
WHERE e.produto = 'ETANOL' AND g.produto = 'GASOLINA'
GROUP BY ALL
