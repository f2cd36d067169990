WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM industry_pairs WHERE correlation >= 0.6
), reached AS (
    SELECT symbol, industry, symbol AS other FROM industry_returns GROUP BY ALL HAVING count(*) >= 60
    UNION
    SELECT r.symbol, r.industry, l.other FROM reached r JOIN links l ON l.symbol = r.other
)
SELECT symbol, industry, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
