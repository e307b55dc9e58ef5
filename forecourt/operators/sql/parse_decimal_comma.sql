SELECT f.* REPLACE (t.received_at AS received_at, t.valor_venda AS valor_de_venda)
FROM price_feed f JOIN typed_lines t USING (line_id)
