SELECT *, TIMESTAMP '2026-02-14' AS load_time FROM stock_history
