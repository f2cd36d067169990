SELECT symbol, date, close, COLUMNS('^(daily|moving)_')
FROM metrics
WHERE scope = 'rows'
QUALIFY date = max(date) OVER (PARTITION BY symbol)
