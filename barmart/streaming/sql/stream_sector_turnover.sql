SELECT date, sector, count(*) AS bar_count, count(*) FILTER (close > open) AS up_count,
       sum(if(close > 0 AND volume > 0, close::DOUBLE * volume::DOUBLE, 0)) AS turnover
FROM feed_bars LEFT JOIN profiles USING (symbol)
GROUP BY ALL
