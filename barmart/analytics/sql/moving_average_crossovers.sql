WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS nth FROM metrics WHERE scope = 'history'
), watched AS (
    SELECT symbol, date, 7 AS fast_rows, 30 AS slow_rows,
           moving_avg_7_day AS fast_avg, moving_avg_30_day AS slow_avg
    FROM numbered WHERE nth >= 30
    UNION ALL
    SELECT symbol, date, 30, 90, moving_avg_30_day, moving_avg_90_day FROM numbered WHERE nth >= 90
)
SELECT *, if(fast_avg > slow_avg, 'up', 'down') AS direction
FROM watched
WHERE fast_avg <> slow_avg
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, fast_rows ORDER BY date)
