SELECT * FROM stock_history WHERE symbol IS NOT NULL AND date IS NOT NULL
