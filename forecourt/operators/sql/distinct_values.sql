SELECT 'produto' AS column_name, produto AS category, count(*) AS n_rows
FROM served_prices GROUP BY produto
UNION ALL SELECT 'uf', uf, count(*) FROM served_prices GROUP BY uf
UNION ALL SELECT 'regiao', regiao, count(*) FROM served_prices GROUP BY regiao
