SELECT * REPLACE (symbol AS company_id) FROM run_versions WHERE effective_date = TIMESTAMP '2026-02-14'
