WITH compared AS (
    SELECT exchange, date, close, lag(close) OVER w AS last,
           close::DECIMAL(38, 8) * count(*) OVER (w ROWS 29 PRECEDING) > sum(close) OVER (w ROWS 29 PRECEDING) AS above
    FROM bars JOIN listings USING (symbol)
    WHERE close > 0 AND exchange IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT exchange, date, count(*) FILTER (close > last) AS advancers, count(*) FILTER (close < last) AS decliners,
       count(*) FILTER (close = last) AS unchanged, count(*) FILTER (above) AS above_average,
       (sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY date))::BIGINT AS advance_decline
FROM compared
GROUP BY exchange, date
