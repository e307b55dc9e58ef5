SELECT cnpj, produto, line_id, uf, cidade, bandeira, data_coleta, valor_venda
FROM priced_lines
WHERE cnpj <> ''
QUALIFY row_number() OVER (
    PARTITION BY cnpj, produto ORDER BY data_coleta DESC, received_at DESC, line_id DESC) = 1
