SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY ano_ref, semestre_ref) AS row_share
FROM (
    SELECT ano_ref, semestre_ref,
           (2 * (ano_ref - year(data_coleta)) + semestre_ref
            - CASE WHEN month(data_coleta) <= 6 THEN 1 ELSE 2 END)::INT AS halves_late,
           count(*) AS n_rows, min(data_coleta) AS first_date, max(data_coleta) AS last_date
    FROM normalised_rows
    WHERE data_coleta IS NOT NULL
    GROUP BY ALL
)
