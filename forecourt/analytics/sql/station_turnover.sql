WITH present AS (
    SELECT DISTINCT uf, cnpj, ano_ref, semestre_ref, 2 * ano_ref + semestre_ref AS half
    FROM clean_rows WHERE cnpj <> ''
),
judged AS (
    SELECT a.*, a.half = min(a.half) OVER (PARTITION BY a.uf, a.cnpj) AS is_new,
           b.half IS NOT NULL AS stayed
    FROM present a LEFT JOIN present b ON b.uf = a.uf AND b.cnpj = a.cnpj AND b.half = a.half - 1
),
departed AS (
    SELECT a.uf, a.half + 1 AS half, count(*) AS n
    FROM present a ANTI JOIN present b ON b.uf = a.uf AND b.cnpj = a.cnpj AND b.half = a.half + 1
    GROUP BY ALL
)
SELECT uf, ano_ref, semestre_ref, count(*) AS n_stations, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (stayed) AS n_stayed,
       count(*) FILTER (NOT is_new AND NOT stayed) AS n_returned, coalesce(max(n), 0) AS n_gone
FROM judged LEFT JOIN departed USING (uf, half)
GROUP BY ALL
