SELECT symbol, date, close, daily_change FROM metrics WHERE scope = 'history'
