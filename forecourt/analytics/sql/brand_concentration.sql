WITH stations AS (
    SELECT uf, cidade, year(data_coleta)::INT AS survey_year, cnpj,
           arg_max(bandeira, (data_coleta, id)) AS brand
    FROM served_prices
    WHERE cidade IS NOT NULL AND bandeira IS NOT NULL AND cnpj <> ''
    GROUP BY ALL
),
brands AS (
    SELECT uf, cidade, survey_year, brand, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY uf, cidade, survey_year) AS portion
    FROM stations GROUP BY uf, cidade, survey_year, brand
)
SELECT uf, cidade, survey_year, sum(n)::BIGINT AS n_stations, count(*) AS n_brands,
       first(brand ORDER BY n DESC, brand) AS top_brand, max(portion) AS top_share,
       sum(portion * portion) AS concentration
FROM brands
GROUP BY ALL
