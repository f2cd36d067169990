WITH times AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT extracted_at FROM symbol_extracts)
), seen AS (
    SELECT symbol, n, count(*) AS variants, min(name) AS name, min(exchange) AS exchange
    FROM (SELECT DISTINCT * FROM symbol_extracts WHERE symbol IS NOT NULL) JOIN times USING (extracted_at)
    GROUP BY ALL
), steps AS (
    SELECT coalesce(b.symbol, a.symbol) AS symbol, extracted_at, a, b
    FROM seen a FULL JOIN seen b ON a.symbol = b.symbol AND a.n + 1 = b.n
    JOIN times t ON t.n = coalesce(b.n, a.n + 1) AND t.n > 1
)
SELECT symbol, extracted_at, 'added' AS change, NULL AS old_value, NULL AS new_value
FROM steps WHERE a.symbol IS NULL
UNION ALL
SELECT symbol, extracted_at, 'removed', NULL, NULL FROM steps WHERE b.symbol IS NULL
UNION ALL
SELECT symbol, extracted_at, 'moved', a.exchange, b.exchange FROM steps
WHERE a.variants = 1 AND b.variants = 1 AND a.exchange IS DISTINCT FROM b.exchange
UNION ALL
SELECT symbol, extracted_at, 'renamed', a.name, b.name FROM steps
WHERE a.variants = 1 AND b.variants = 1 AND a.name IS DISTINCT FROM b.name
