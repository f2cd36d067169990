SELECT exchange, industry, month, day_count AS trading_days, count(*) AS fact_rows,
       count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (close > open) AS up_rows,
       count(*) FILTER (adjclose > moving_avg_7_days) AS above_7,
       count(*) FILTER (adjclose > moving_avg_30_days) AS above_30,
       count(*) FILTER (adjclose > moving_avg_90_days) AS above_90
FROM rebuilt_fact
JOIN listings USING (symbol)
JOIN profiles USING (symbol)
JOIN (
    SELECT strftime(date, '%Y%m')::INT AS month, count(*)::INT AS day_count FROM trading_days GROUP BY month
) ON month = date_key // 100
GROUP BY exchange, industry, month, day_count
