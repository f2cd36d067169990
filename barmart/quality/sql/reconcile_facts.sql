WITH judged AS (
    SELECT symbol,
           symbol IN (SELECT symbol FROM listings) AS listed,
           symbol IN (SELECT symbol FROM profiles) AS profiled,
           date IN (SELECT date FROM trading_days) AS trading,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS last,
           (close > open AND close < last) OR (close < open AND close > last) AS opposite
    FROM bars
)
SELECT symbol, count(*) AS incremental_rows,
       count(*) FILTER (listed AND profiled AND trading) AS full_rows,
       CASE WHEN NOT listed THEN 'no_listing' WHEN NOT profiled THEN 'no_profile'
            WHEN NOT bool_and(trading) THEN 'shut_days' ELSE 'none' END AS reason,
       count(*) FILTER (listed AND profiled AND trading AND opposite) AS opposite_signs
FROM judged
GROUP BY symbol, listed, profiled
