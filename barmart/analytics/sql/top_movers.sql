WITH moves AS (
    SELECT *, (open::DECIMAL(38, 8) * 100000000)::HUGEINT AS o, (close::DECIMAL(38, 8) * 100000000)::HUGEINT AS c,
           sign(c - o) * ((2 * abs(c - o) * 100000000 + o) // (2 * o)) AS change
    FROM bars JOIN listings USING (symbol)
    WHERE open > 0 AND close > 0 AND exchange IS NOT NULL
)
SELECT date, exchange, if(change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, exchange, change > 0 ORDER BY abs(change) DESC, symbol))::INT AS rank,
       symbol, name, close, change::DECIMAL(29, 0) * 0.00000001 AS change_pct
FROM moves
QUALIFY rank <= 10 AND change <> 0
