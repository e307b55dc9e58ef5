SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE raw_prices))::INT AS n_columns
FROM raw_prices
