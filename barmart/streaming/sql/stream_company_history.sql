SELECT * EXCLUDE (company_id), (row_number() OVER (PARTITION BY symbol ORDER BY effective_date))::INT AS version
FROM extract_versions
