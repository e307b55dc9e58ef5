SELECT e.line_id AS ethanol_line_id, g.line_id AS gasoline_line_id, cnpj, data_coleta,
       e.valor_venda / g.valor_venda AS price_ratio
FROM priced_lines e JOIN priced_lines g USING (cnpj, data_coleta)
WHERE cnpj <> '' AND e.produto = 'ETANOL' AND g.produto = 'GASOLINA'
  AND e.received_at BETWEEN g.received_at - INTERVAL 24 HOURS AND g.received_at + INTERVAL 24 HOURS
