SELECT 'produto' AS column_name, produto AS category, count(*) AS n_rows
FROM clean_rows GROUP BY produto
UNION ALL SELECT 'uf', uf, count(*) FROM clean_rows GROUP BY uf
UNION ALL SELECT 'regiao', regiao, count(*) FROM clean_rows GROUP BY regiao
