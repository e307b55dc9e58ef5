WITH weeks AS (
    SELECT DISTINCT uf, cidade, date_trunc('week', data_coleta)::DATE AS covered
    FROM served_prices WHERE cidade IS NOT NULL
)
SELECT a.uf, a.cidade, a.covered + 7 AS first_week, b.covered - 7 AS last_week,
       ((b.covered - a.covered) // 7 - 1)::INT AS n_weeks
FROM weeks a ASOF JOIN weeks b ON a.uf = b.uf AND a.cidade = b.cidade AND a.covered < b.covered
WHERE b.covered - a.covered > 7
