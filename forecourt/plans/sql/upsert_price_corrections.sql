WITH winners AS (
    SELECT * EXCLUDE (line_id, received_at)
    FROM servable_lines
    WHERE cnpj <> ''
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, produto, data_coleta ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT s.id AS old_id,
       s.* EXCLUDE (id) REPLACE (coalesce(w.valor_venda, s.valor_venda) AS valor_venda),
       CASE WHEN w.valor_venda <> s.valor_venda THEN 'updated' ELSE 'kept' END AS outcome
FROM served_prices s LEFT JOIN winners w USING (cnpj, produto, data_coleta)
UNION ALL
SELECT NULL, w.*, 'inserted'
FROM winners w ANTI JOIN served_prices USING (cnpj, produto, data_coleta)
