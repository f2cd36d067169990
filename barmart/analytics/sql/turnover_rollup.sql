SELECT (4 - bit_count(grouping(exchange, sector, year, quarter)))::INT AS level, exchange, sector, year, quarter,
       count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count,
       sum(if(close > 0 AND volume > 0, close::DOUBLE * volume::DOUBLE, 0)) AS turnover
FROM (SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter FROM trading_bars)
JOIN listings USING (symbol)
JOIN profiles USING (symbol)
GROUP BY ROLLUP (exchange, sector, year, quarter)
HAVING count(*) > 0
