WITH centred AS (
    SELECT *, date_trunc('month', data_coleta) AS month_start, count(*) OVER market AS n,
           quantile_cont(valor_venda::DECIMAL(18, 6), 0.5) OVER market AS centre
    FROM served_prices
    WINDOW market AS (PARTITION BY uf, produto, date_trunc('month', data_coleta))
),
spread AS (
    SELECT *, quantile_cont(abs(valor_venda - centre), 0.5)
              OVER (PARTITION BY uf, produto, month_start) AS deviation
    FROM centred
)
SELECT id, uf, produto, data_coleta, valor_venda, centre::DOUBLE AS median_price,
       deviation::DOUBLE AS median_deviation
FROM spread
WHERE n >= 10 AND abs(valor_venda - centre) > 6 * deviation
  AND 10 * abs(valor_venda - centre) > centre
