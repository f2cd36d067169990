SELECT symbol, date, max(high) OVER span AS high_52w, min(low) OVER span AS low_52w,
       coalesce(high > max(high) OVER earlier, false) AS is_new_high,
       coalesce(low < min(low) OVER earlier, false) AS is_new_low
FROM (SELECT symbol, date, if(high > 0, high, NULL) AS high, if(low > 0, low, NULL) AS low FROM bars)
WINDOW span AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY date
                   RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
