WITH offers AS (
    SELECT *, date_trunc('month', data_coleta)::DATE AS month_start
    FROM station_prices
    WHERE cidade IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uf, cidade, produto, month_start, cnpj ORDER BY data_coleta DESC, id DESC) = 1
)
SELECT uf, cidade, produto, month_start,
       (row_number() OVER (
           PARTITION BY uf, cidade, produto, month_start ORDER BY valor_venda, cnpj))::INT AS place,
       cnpj, revenda, data_coleta, valor_venda
FROM offers
QUALIFY place <= 3
