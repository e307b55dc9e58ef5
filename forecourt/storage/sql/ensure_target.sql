SELECT * FROM served_prices
