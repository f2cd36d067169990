WITH RECURSIVE clues AS (
    SELECT DISTINCT symbol, kind,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clue
    FROM (SELECT symbol, unnest([1, 2]) AS kind, unnest([companyname, website]) AS text FROM profile_extracts)
    WHERE symbol IS NOT NULL
), links AS (
    SELECT DISTINCT a.symbol, b.symbol AS other FROM clues a JOIN clues b USING (kind, clue) WHERE clue <> ''
), reached AS (
    SELECT symbol, symbol AS other FROM clues
    UNION
    SELECT r.symbol, l.other FROM reached r JOIN links l ON l.symbol = r.other
)
SELECT symbol, min(other) AS issuer_id, count(*) AS group_size FROM reached GROUP BY symbol
