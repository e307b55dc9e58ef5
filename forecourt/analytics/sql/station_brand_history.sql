WITH surveyed AS (
    SELECT cnpj, data_coleta, arg_max(bandeira, id) AS bandeira
    FROM served_prices WHERE bandeira IS NOT NULL AND cnpj <> '' GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_coleta)
            - row_number() OVER (PARTITION BY cnpj, bandeira ORDER BY data_coleta) AS island
    FROM surveyed
),
runs AS (
    SELECT cnpj, bandeira, island, min(data_coleta) AS valid_from, count(*) AS n_days
    FROM islands GROUP BY ALL
)
SELECT cnpj, (row_number() OVER station)::INT AS version_no, bandeira, valid_from,
       lead(valid_from) OVER station AS valid_to, n_days
FROM runs
WINDOW station AS (PARTITION BY cnpj ORDER BY valid_from)
