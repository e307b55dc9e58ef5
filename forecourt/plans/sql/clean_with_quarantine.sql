SELECT * EXCLUDE (price_text, received_at) FROM typed_lines
