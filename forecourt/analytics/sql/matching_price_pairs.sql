WITH quotes AS (
    SELECT uf, cidade, bairro, produto, data_coleta, cnpj, min(valor_venda) AS price
    FROM priced_rows WHERE cidade IS NOT NULL AND cnpj <> '' GROUP BY ALL
)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS n_shared,
       count(*) FILTER (a.price = b.price) AS n_equal,
       min(data_coleta) FILTER (a.price = b.price) AS first_equal,
       max(data_coleta) FILTER (a.price = b.price) AS last_equal
FROM quotes a JOIN quotes b USING (uf, cidade, bairro, produto, data_coleta)
WHERE a.cnpj < b.cnpj
GROUP BY a.cnpj, b.cnpj
HAVING n_shared >= 20 AND 5 * n_equal >= 4 * n_shared
