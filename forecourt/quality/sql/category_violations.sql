SELECT violation, found_value, expected_value, count(*) AS n_rows
FROM (
    SELECT 'unknown_state' AS violation, uf AS found_value, NULL::VARCHAR AS expected_value
    FROM clean_rows ANTI JOIN state_codes USING (uf)
    UNION ALL
    SELECT 'unknown_region', regiao, NULL
    FROM clean_rows ANTI JOIN state_codes USING (regiao) WHERE regiao IS NOT NULL
    UNION ALL
    SELECT 'wrong_region', r.regiao, s.regiao
    FROM clean_rows r JOIN state_codes s USING (uf)
    WHERE r.regiao <> s.regiao AND r.regiao IN (SELECT regiao FROM state_codes)
    UNION ALL
    SELECT 'unknown_product', produto, NULL FROM clean_rows ANTI JOIN product_codes USING (produto)
    UNION ALL
    SELECT 'wrong_unit', r.unidade_medida, p.unidade_medida
    FROM clean_rows r JOIN product_codes p USING (produto)
    WHERE r.unidade_medida <> p.unidade_medida
)
GROUP BY ALL
