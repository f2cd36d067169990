WITH states AS (
    SELECT DISTINCT symbol, date, arrived_at AS known_from,
           max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
               OVER (PARTITION BY symbol, date ORDER BY arrived_at NULLS FIRST)
    FROM (SELECT * FROM bar_feed UNION ALL BY NAME SELECT * FROM stock_history)
    WHERE symbol IS NOT NULL AND date IS NOT NULL
),
openings AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date, open, high, low, close, volume, adjclose ORDER BY known_from NULLS FIRST
    ) = 1
)
SELECT *, (row_number() OVER w)::INT AS version, lead(known_from) OVER w AS known_to,
       known_to IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY symbol, date ORDER BY known_from NULLS FIRST)
