WITH usable AS (
    SELECT * FROM trading_bars WHERE close IS NOT NULL
), wanted AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM usable GROUP BY symbol)
    JOIN trading_days ON date BETWEEN first_day AND last_day
)
SELECT w.symbol, w.date, u.date AS source_date, close, adjclose,
       CASE WHEN u.date < w.date THEN 0 ELSE volume END AS volume, u.date < w.date AS is_filled
FROM wanted w ASOF JOIN usable u ON w.symbol = u.symbol AND w.date >= u.date
