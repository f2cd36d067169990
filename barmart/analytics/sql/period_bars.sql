SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
       last(adjclose ORDER BY date) FILTER (adjclose IS NOT NULL) AS adjclose, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM bars)
GROUP BY ALL
