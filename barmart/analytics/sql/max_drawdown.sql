WITH falls AS (
    SELECT symbol, date, (adjclose * 100000000)::HUGEINT AS price,
           max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           (2 * (peak - price) * 100000000 + peak) // (2 * peak) AS fall
    FROM bars
    WHERE adjclose > 0
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, date) = 1
)
SELECT t.symbol, (t.fall::DECIMAL(29, 0) * 0.00000001)::DECIMAL(18, 8) AS max_drawdown,
       min(f.date) FILTER (t.fall > 0 AND f.price = t.peak) AS peak_date,
       min(t.date) FILTER (t.fall > 0) AS trough_date,
       min(f.date) FILTER (t.fall > 0 AND f.date > t.date AND f.price >= t.peak) AS recovery_date
FROM troughs t JOIN falls f ON f.symbol = t.symbol
GROUP BY ALL
