SELECT * REPLACE (symbol AS company_id) FROM run_versions
