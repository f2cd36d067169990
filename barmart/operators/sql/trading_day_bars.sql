SELECT * FROM trading_bars
