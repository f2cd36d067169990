SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
FROM stock_history
GROUP BY symbol, date
