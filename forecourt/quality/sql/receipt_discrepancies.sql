WITH confirmed AS (
    SELECT cnpj, produto, data_coleta, min(valor_recibo) AS receipt_price
    FROM pump_receipts WHERE valor_recibo > 0 AND isfinite(valor_recibo)
    GROUP BY ALL HAVING count(DISTINCT valor_recibo) = 1
), wrong AS (
    SELECT cnpj, produto, data_coleta, valor_venda, count(*) AS n_rows, receipt_price
    FROM priced_rows JOIN confirmed USING (cnpj, produto, data_coleta)
    WHERE cnpj <> '' AND abs(valor_venda - receipt_price) > 0.00075 GROUP BY ALL
), spelled AS (
    SELECT *, printf('%019.0f', valor_venda * 1000) AS a, printf('%019.0f', receipt_price * 1000) AS b,
           list_filter(range(1, 20), lambda i: a[i] <> b[i]) AS places,
           log10(valor_venda / receipt_price) AS powers
    FROM wrong
)
SELECT * EXCLUDE (a, b, places, powers),
       CASE WHEN abs(powers) > 0.5 AND abs(powers - round(powers)) < 0.001 THEN 'decimal_shift'
            WHEN len(places) = 1 THEN 'one_digit'
            WHEN len(places) = 2 AND a[places[1]] = b[places[2]] AND a[places[2]] = b[places[1]]
                THEN 'swapped_digits'
            ELSE 'other' END AS slip
FROM spelled
