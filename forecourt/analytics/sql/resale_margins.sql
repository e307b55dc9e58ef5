SELECT uf, produto, year(data_coleta)::INT AS survey_year, count(*) AS n_prices,
       count(*) FILTER (has_cost) AS n_with_cost, avg(valor_venda) FILTER (has_cost) AS mean_sale,
       avg(valor_de_compra) FILTER (has_cost) AS mean_cost, mean_sale / mean_cost AS markup_ratio,
       count(*) FILTER (has_cost AND valor_venda < valor_de_compra) AS n_below_cost
FROM (SELECT *, valor_de_compra > 0 AND isfinite(valor_de_compra) AS has_cost FROM priced_rows)
GROUP BY uf, produto, survey_year
