SELECT symbol, date, open, close,
       if(open <> 0 AND close IS NOT NULL, (close::DECIMAL(19, 8) - open) / open, 0) AS daily_change_pct
FROM stock_history
