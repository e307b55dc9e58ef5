WITH chained AS (
    SELECT line_id, cnpj, produto, received_at, valor_venda,
           lag(line_id) OVER series AS previous_line_id,
           lag(valor_venda) OVER series AS previous_price, price_text::DECIMAL(34, 14) AS exact,
           lag(price_text::DECIMAL(34, 14)) OVER series AS previous_exact
    FROM priced_lines
    WHERE cnpj <> ''
    WINDOW series AS (PARTITION BY cnpj, produto ORDER BY received_at, line_id)
)
SELECT * EXCLUDE (exact, previous_exact)
FROM chained
WHERE 10 * abs(exact - previous_exact) > previous_exact
