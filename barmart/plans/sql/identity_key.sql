SELECT symbol, strftime(date, '%Y%m%d')::INT AS date_key,
       row_number() OVER (ORDER BY run, symbol, date) AS fact_id, run
FROM (
    SELECT symbol, date, 1 AS run FROM bars
    UNION ALL
    SELECT symbol, date, 2 FROM feed_bars ANTI JOIN bars USING (symbol, date)
)
