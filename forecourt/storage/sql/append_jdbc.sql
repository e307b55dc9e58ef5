SELECT * EXCLUDE (line_id, received_at) FROM servable_lines
