SELECT symbol, date, close, company_id, sector, effective_date
FROM bars JOIN run_versions USING (symbol)
WHERE is_current
