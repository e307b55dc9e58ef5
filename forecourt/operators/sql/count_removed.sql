SELECT count(*) AS n_rows, n_rows - (SELECT count(*) FROM clean_rows) AS n_removed,
       (SELECT count(*) FROM clean_rows) AS n_kept
FROM raw_prices
