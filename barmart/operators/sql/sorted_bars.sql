SELECT * FROM bars ORDER BY date, symbol
