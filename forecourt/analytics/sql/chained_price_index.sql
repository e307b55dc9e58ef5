WITH months AS (
    SELECT produto, cnpj, date_trunc('month', data_coleta)::DATE AS month_start,
           avg(valor_venda) AS price
    FROM station_prices GROUP BY ALL
),
links AS (
    SELECT a.produto, a.month_start, count(b.price) AS n_matched,
           coalesce(geomean(a.price / b.price), 1) AS link_ratio
    FROM months a
    LEFT JOIN months b ON b.produto = a.produto AND b.cnpj = a.cnpj
                      AND b.month_start = a.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY produto ORDER BY month_start) AS price_index
FROM links
