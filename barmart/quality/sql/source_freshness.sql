WITH marks AS (
    SELECT symbol, count(DISTINCT date) AS bar_days, max(date) AS own, max(max(date)) OVER () AS latest
    FROM (SELECT symbol, date FROM stock_history UNION ALL SELECT symbol, NULL FROM symbols)
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, EXISTS (SELECT 1 FROM symbols s WHERE s.symbol = marks.symbol) AS in_symbols, bar_days,
       coalesce(strftime(own, '%Y%m%d')::INT, 0) AS high_water_mark,
       coalesce(strftime(latest, '%Y%m%d')::INT, 0) AS global_mark,
       CASE WHEN own IS NOT NULL
            THEN (SELECT count(*) FROM trading_days WHERE date > own AND date <= latest)::INT
       END AS trading_days_behind
FROM marks
