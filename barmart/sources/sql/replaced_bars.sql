SELECT * FROM stock_history
