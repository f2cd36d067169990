SELECT h.symbol, h.date, count(*) AS row_count, count(DISTINCT h) AS distinct_rows,
       (max(h.close)::DECIMAL(19, 8) - min(h.close))::DECIMAL(19, 8) AS close_spread,
       max(h.volume) - min(h.volume) AS volume_spread,
       bool_and(h IS DISTINCT FROM b) AS is_blend
FROM stock_history h JOIN bars b ON b.symbol = h.symbol AND b.date = h.date
GROUP BY h.symbol, h.date
HAVING distinct_rows > 1
