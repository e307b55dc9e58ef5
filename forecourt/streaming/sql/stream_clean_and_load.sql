SELECT * EXCLUDE (received_at) FROM servable_lines
