SELECT symbol, company_name AS companyname, industry, website, description, ceo, sector,
       effective_date AS valid_from, end_date AS valid_to
FROM run_versions
