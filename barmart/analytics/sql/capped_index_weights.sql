WITH members AS (
    SELECT symbol, sector, mktcap::DOUBLE / sum(mktcap::DOUBLE) OVER s AS raw_weight,
           greatest(0.05, 1 / count(*) OVER s) AS cap,
           row_number() OVER (s ORDER BY mktcap DESC, symbol) - 1 AS larger
    FROM profiles
    WHERE sector <> '' AND mktcap > 0
    WINDOW s AS (PARTITION BY sector)
), trials AS (
    SELECT *, (1 - larger * cap) / sum(raw_weight) OVER (PARTITION BY sector ORDER BY larger DESC) AS k
    FROM members
), scales AS (
    SELECT sector, arg_min(k, larger) AS k FROM trials WHERE k * raw_weight <= cap + 1e-12 GROUP BY sector
)
SELECT symbol, sector, raw_weight, least(cap, k * raw_weight) AS weight
FROM members JOIN scales USING (sector)
