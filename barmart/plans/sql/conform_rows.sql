SELECT symbol AS company_id, symbol, companyname AS company_name, industry, website, description, ceo, sector,
       true AS is_current, TIMESTAMP '2026-02-14' AS effective_date, NULL::TIMESTAMP AS end_date,
       CASE WHEN symbol IS NULL OR length(symbol) > 16 THEN 'symbol'
            WHEN length(companyname) > 512 THEN 'company_name'
            WHEN length(industry) > 64 THEN 'industry'
            WHEN length(website) > 64 THEN 'website'
            WHEN length(description) > 2048 THEN 'description'
            WHEN length(ceo) > 64 THEN 'ceo'
            WHEN length(sector) > 64 THEN 'sector' END AS rejected_for
FROM company_profile
