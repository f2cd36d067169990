WITH changes AS (
    SELECT sector, (close - open)::DOUBLE / open::DOUBLE AS r,
           unnest(['weekday', 'month']) AS period_type,
           unnest([dayofweek(date) + 1, month(date)])::INT AS period_number
    FROM trading_bars JOIN profiles USING (symbol)
    WHERE open > 0 AND close > 0 AND sector <> ''
)
SELECT sector, period_type, period_number, count(*) AS bar_count, avg(r) AS mean_return,
       median(r) AS median_return, avg((r > 0)::INT) AS up_share
FROM changes
GROUP BY ALL
