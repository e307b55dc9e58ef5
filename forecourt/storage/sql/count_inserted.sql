SELECT count(*) AS n_inserted, count(*) AS n_ids FROM servable_lines
