WITH dated AS (SELECT * FROM normalised_rows WHERE cnpj <> '' AND data_coleta IS NOT NULL),
states AS (SELECT cnpj, data_coleta, min(uf) AS uf FROM dated WHERE uf IS NOT NULL GROUP BY ALL),
quarters AS (
    SELECT cnpj, data_coleta, min(bairro) AS bairro FROM dated WHERE bairro IS NOT NULL GROUP BY ALL
)
SELECT r.cnpj, r.produto, r.data_coleta, r.valor_venda, coalesce(r.uf, s.uf) AS uf,
       coalesce(r.bairro, q.bairro) AS bairro,
       coalesce(r.uf, s.uf) IS NOT NULL AND coalesce(r.bairro, q.bairro) IS NOT NULL AS recovered
FROM dated r
ASOF LEFT JOIN states s ON r.cnpj = s.cnpj AND r.data_coleta >= s.data_coleta
ASOF LEFT JOIN quarters q ON r.cnpj = q.cnpj AND r.data_coleta >= q.data_coleta
WHERE r.produto IS NOT NULL AND r.valor_venda IS NOT NULL AND (r.uf IS NULL OR r.bairro IS NULL)
