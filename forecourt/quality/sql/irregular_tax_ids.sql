WITH ids AS (SELECT cnpj, count(*) AS n_rows FROM normalised_rows WHERE cnpj <> '' GROUP BY cnpj)
SELECT a.cnpj, a.n_rows, b.cnpj AS repaired_cnpj
FROM ids a LEFT JOIN ids b ON length(a.cnpj) < 14 AND b.cnpj = lpad(a.cnpj, 14, '0')
WHERE length(a.cnpj) <> 14
