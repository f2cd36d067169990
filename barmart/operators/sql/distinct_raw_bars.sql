SELECT DISTINCT * FROM stock_history
