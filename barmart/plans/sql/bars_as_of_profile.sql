WITH usable AS (
    SELECT * FROM (SELECT DISTINCT * FROM profile_extracts)
    QUALIFY count(*) OVER (PARTITION BY symbol, extracted_at) = 1
)
SELECT b.symbol, date, close, extracted_at, companyname AS company_name, sector, industry, mktcap
FROM all_bars b ASOF LEFT JOIN usable u ON b.symbol = u.symbol AND b.date::TIMESTAMP >= u.extracted_at
