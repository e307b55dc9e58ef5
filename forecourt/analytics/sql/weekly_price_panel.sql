WITH observed AS (
    SELECT cnpj, produto, date_trunc('week', data_coleta)::DATE AS seen,
           arg_max(valor_venda, (data_coleta, id)) AS valor_venda
    FROM station_prices GROUP BY ALL
),
carried AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS age,
           max(seen) OVER (PARTITION BY cnpj, produto) AS last_seen
    FROM observed
)
SELECT cnpj, produto, seen + 7 * age AS week_start, arg_min(valor_venda, age) AS valor_venda,
       min(age) AS weeks_old
FROM carried
WHERE seen + 7 * age <= last_seen
GROUP BY ALL
