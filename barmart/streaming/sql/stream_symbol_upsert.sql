WITH observed AS (
    SELECT * FROM (SELECT DISTINCT * FROM symbol_extracts WHERE symbol IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol, extracted_at) = 1
)
SELECT symbol, last(name ORDER BY extracted_at) AS name, last(exchange ORDER BY extracted_at) AS exchange,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM observed
GROUP BY symbol
