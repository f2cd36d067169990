SELECT * FROM (
    SELECT symbol, seen_at AS extracted_at,
           unnest(['companyname', 'industry', 'website', 'description', 'ceo', 'sector']) AS column_name,
           unnest([a.company_name, a.industry, a.website, a.description, a.ceo, a.sector]) AS old_value,
           unnest([b.company_name, b.industry, b.website, b.description, b.ceo, b.sector]) AS new_value
    FROM (
        SELECT symbol, seen_at, lag(state) OVER w AS a, state AS b
        FROM extract_states
        WINDOW w AS (PARTITION BY symbol ORDER BY seen_at)
        QUALIFY row_number() OVER w > 1
    )
)
WHERE old_value IS DISTINCT FROM new_value
