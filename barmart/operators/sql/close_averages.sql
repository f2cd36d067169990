SELECT symbol, date, close, COLUMNS('^moving_') FROM metrics WHERE scope = 'history'
