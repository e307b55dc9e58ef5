SELECT * FROM raw_prices
UNION ALL BY NAME
SELECT u.* REPLACE (t.valor_venda AS valor_de_venda)
FROM unmarked_lines u JOIN typed_lines t USING (line_id)
