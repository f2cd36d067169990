WITH changes AS (
    SELECT symbol, date, adjclose::DOUBLE / lag(adjclose::DOUBLE) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
    FROM trading_bars WHERE adjclose > 0
)
SELECT sector, date, count(*) AS member_count,
       sum(greatest(-0.2, least(0.2, r)) * mktcap::DOUBLE) / sum(mktcap::DOUBLE) AS sector_return,
       100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM changes JOIN profiles USING (symbol)
WHERE r IS NOT NULL AND sector <> '' AND mktcap > 0
GROUP BY sector, date
