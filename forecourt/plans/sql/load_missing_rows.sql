SELECT * FROM servable_rows
EXCEPT ALL
SELECT * EXCLUDE (id) FROM served_prices
