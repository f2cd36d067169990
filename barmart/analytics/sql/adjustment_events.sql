SELECT symbol, date, lag(date) OVER w AS previous_date, factor / lag(factor) OVER w AS step,
       CASE WHEN step >= 1.25 THEN 'split' WHEN step <= 0.8 THEN 'reverse_split'
            WHEN step > 1 THEN 'dividend' ELSE 'other' END AS kind
FROM (SELECT *, adjclose::DOUBLE / close::DOUBLE AS factor FROM bars WHERE close > 0 AND adjclose > 0)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY step > 1.002 OR step < 0.998
