SELECT column_name, n_null, (SELECT count(*) FROM raw_prices) AS n_rows
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (valor_de_compra))) AS "\0" FROM normalised_rows)
UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
