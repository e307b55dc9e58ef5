WITH judged AS (
    SELECT ano_ref, semestre_ref, bairro IS NULL AS lacks_bairro,
           uf IS NULL OR produto IS NULL OR data_coleta IS NULL OR valor_venda IS NULL AS lacks_more
    FROM normalised_rows
)
SELECT ano_ref, semestre_ref, count(*) AS n_rows,
       count(*) FILTER (lacks_bairro OR lacks_more) AS n_removed,
       count(*) FILTER (NOT (lacks_bairro OR lacks_more)) AS n_kept,
       count(*) FILTER (lacks_bairro AND NOT lacks_more) AS n_only_bairro
FROM judged
GROUP BY GROUPING SETS ((ano_ref, semestre_ref), ())
