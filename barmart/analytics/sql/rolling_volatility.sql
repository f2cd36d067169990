SELECT symbol, date, r AS daily_return,
       if(count(r) OVER w >= 7, stddev_samp(r) OVER (w ROWS 6 PRECEDING) * sqrt(252), NULL) AS volatility_7,
       if(count(r) OVER w >= 30, stddev_samp(r) OVER (w ROWS 29 PRECEDING) * sqrt(252), NULL) AS volatility_30,
       if(count(r) OVER w >= 90, stddev_samp(r) OVER (w ROWS 89 PRECEDING) * sqrt(252), NULL) AS volatility_90
FROM plain_returns
WINDOW w AS (PARTITION BY symbol ORDER BY date)
