SELECT DISTINCT cnpj, produto, data_coleta, valor_venda FROM priced_lines WHERE cnpj <> ''
