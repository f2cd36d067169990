SELECT *, date IN (SELECT date FROM trading_days) AS is_trading_day FROM bar_days
