SELECT * FROM served_prices ORDER BY id LIMIT 5
