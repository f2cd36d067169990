WITH priced AS (
    SELECT symbol, date, adjclose AS price, row_number() OVER w AS n,
           count(*) OVER (PARTITION BY symbol) AS last,
           n >= 90 AND 3 * sum(adjclose) OVER (w ROWS 29 PRECEDING)
                       > sum(adjclose) OVER (w ROWS 89 PRECEDING) AS rising
    FROM bars WHERE adjclose > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
entries AS (
    SELECT symbol, n AS entry, date AS entry_date, price AS entry_price FROM priced
    WINDOW w AS (PARTITION BY symbol ORDER BY n)
    QUALIFY lag(rising) OVER w AND NOT lag(rising, 2) OVER w
),
signals AS (
    SELECT *, CASE WHEN 10 * price < 9 * max(price) OVER (PARTITION BY symbol, entry ORDER BY n) THEN 'stop'
                   WHEN NOT rising THEN 'trend' END AS reason
    FROM entries JOIN priced USING (symbol) WHERE n >= entry
),
trades AS (
    SELECT symbol, entry_date, entry_price,
           coalesce(min(n + 1) FILTER (reason IS NOT NULL AND n < last), last) AS n,
           coalesce(arg_min(reason, n) FILTER (reason IS NOT NULL AND n < last), 'open') AS exit_reason
    FROM signals GROUP BY symbol, entry_date, entry_price, last
)
SELECT symbol, entry_date, entry_price, date AS exit_date, price AS exit_price, exit_reason,
       price::DOUBLE / entry_price::DOUBLE - 1 AS trade_return
FROM trades JOIN priced USING (symbol, n)
