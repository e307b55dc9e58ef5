WITH surveyed AS (
    SELECT cnpj, produto, data_coleta, arg_max(valor_venda, id) AS valor_venda
    FROM station_prices GROUP BY ALL
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY cnpj, produto ORDER BY data_coleta)
         - row_number() OVER (PARTITION BY cnpj, produto, valor_venda ORDER BY data_coleta)
           AS island
    FROM surveyed
),
spells AS (
    SELECT cnpj, produto, min(data_coleta) AS first_day, max(data_coleta) AS last_day,
           valor_venda, count(*) AS n_days
    FROM islands GROUP BY cnpj, produto, valor_venda, island
)
SELECT *, valor_venda - lag(valor_venda) OVER series AS price_change,
       (lead(first_day) OVER series - first_day)::INT AS days_to_next
FROM spells
WINDOW series AS (PARTITION BY cnpj, produto ORDER BY first_day)
