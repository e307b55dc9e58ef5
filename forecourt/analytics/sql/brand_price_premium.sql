WITH compared AS (
    SELECT *, avg(valor_venda) OVER (
               PARTITION BY uf, cidade, produto, date_trunc('week', data_coleta) ORDER BY bandeira
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS rivals
    FROM served_prices
    WHERE valor_venda > 0 AND cidade IS NOT NULL AND bandeira IS NOT NULL
)
SELECT bandeira, produto, year(data_coleta)::INT AS survey_year, count(*) AS n_prices,
       avg(valor_venda::DOUBLE / rivals) AS mean_relative_price
FROM compared
WHERE rivals IS NOT NULL
GROUP BY ALL
