SELECT DISTINCT ON (uf, cidade, produto, data_coleta) uf, cidade, produto, data_coleta,
       avg(valor_venda) OVER (PARTITION BY uf, cidade, produto, data_coleta) AS day_mean,
       count(*) OVER span AS n_trailing, avg(valor_venda) OVER span AS trailing_mean,
       min(valor_venda) OVER span AS trailing_min, max(valor_venda) OVER span AS trailing_max
FROM served_prices
WHERE valor_venda > 0 AND cidade IS NOT NULL
WINDOW span AS (
    PARTITION BY uf, cidade, produto ORDER BY data_coleta RANGE INTERVAL 27 DAYS PRECEDING)
