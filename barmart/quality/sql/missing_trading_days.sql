WITH missing AS (
    SELECT symbol, date, day_number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM trading_bars GROUP BY symbol)
    JOIN trading_days ON date BETWEEN first_day AND last_day
    ANTI JOIN trading_bars USING (symbol, date)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY symbol, gap
