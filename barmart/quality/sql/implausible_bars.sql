WITH positive AS (
    SELECT symbol, date, close::DECIMAL(38, 8) AS price,
           lag(price) OVER w AS earlier, lead(price) OVER w AS later,
           row_number() OVER w - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run
    FROM bars
    WHERE close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), flagged AS (
    SELECT symbol, date,
           (price > 5 * earlier AND price > 5 * later) OR (5 * price < earlier AND 5 * price < later) AS spike,
           count(*) OVER (PARTITION BY symbol, price, run) >= 5 AS stale
    FROM positive
)
SELECT symbol, date, close,
       coalesce(low > high OR low > open OR low > close OR open > high OR close > high, false) AS bad_range,
       coalesce(spike, false) AS is_spike, coalesce(stale, false) AS is_stale
FROM bars LEFT JOIN flagged USING (symbol, date)
WHERE bad_range OR is_spike OR is_stale
