WITH months AS (
    SELECT uf, produto, date_trunc('month', data_coleta)::DATE AS month_start,
           count(*) AS n_prices, avg(valor_venda) AS mean_price
    FROM served_prices WHERE valor_venda > 0 GROUP BY ALL
)
SELECT a.*, a.mean_price / m.mean_price AS month_ratio, a.mean_price / y.mean_price AS year_ratio
FROM months a
LEFT JOIN months m
       ON m.uf = a.uf AND m.produto = a.produto AND m.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
       ON y.uf = a.uf AND y.produto = a.produto AND y.month_start = a.month_start - INTERVAL 1 YEAR
