WITH seen AS (
    SELECT symbol, date, (close::DECIMAL(38, 8) * 100000000)::HUGEINT AS units,
           close::DECIMAL(19, 8) - lag(close) OVER w AS cut_change,
           sum(units) OVER (w ROWS 29 PRECEDING) AS s30, nullif(count(units) OVER (w ROWS 29 PRECEDING), 0) AS n30,
           sum(units) OVER (w ROWS 89 PRECEDING) AS s90, nullif(count(units) OVER (w ROWS 89 PRECEDING), 0) AS n90
    FROM bars
    WHERE strftime(date, '%Y%m%d')::INT >= (SELECT mark - 178 FROM first_mark)
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date_key, daily_change AS exact_change, cut_change,
       moving_avg_30_day AS exact_avg_30,
       (sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)))::DECIMAL(29, 0) * 0.00000001 AS cut_avg_30,
       moving_avg_90_day AS exact_avg_90,
       (sign(s90) * ((2 * abs(s90) + n90) // (2 * n90)))::DECIMAL(29, 0) * 0.00000001 AS cut_avg_90
FROM metrics JOIN seen USING (symbol, date)
WHERE scope = 'history'
  AND date_key >= (SELECT mark - 89 FROM first_mark)
  AND (exact_change IS DISTINCT FROM cut_change
       OR exact_avg_30 IS DISTINCT FROM cut_avg_30
       OR exact_avg_90 IS DISTINCT FROM cut_avg_90)
