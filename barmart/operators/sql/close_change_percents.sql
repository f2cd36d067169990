SELECT symbol, date, close, daily_change_pct FROM metrics WHERE scope = 'history'
