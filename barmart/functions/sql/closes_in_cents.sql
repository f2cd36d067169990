SELECT symbol, date, close::DECIMAL(38, 2) AS close, adjclose::DECIMAL(38, 2) AS adjclose FROM stock_history
