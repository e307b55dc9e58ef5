SELECT * FROM unmarked_lines
