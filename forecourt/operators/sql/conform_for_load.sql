SELECT * FROM servable_rows
WHERE (SELECT count(*) FROM servable_rows) = (SELECT count(*) FROM clean_rows)
