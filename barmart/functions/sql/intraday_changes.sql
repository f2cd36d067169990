SELECT symbol, date, open, close, close::DECIMAL(19, 8) - open AS daily_change FROM stock_history
