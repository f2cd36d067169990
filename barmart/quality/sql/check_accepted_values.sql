SELECT 'dim_company_profile' AS table_name, 'is_current' AS column_name, 'accepted_values' AS check_name,
       'error' AS severity, count(DISTINCT is_current) AS failures, count(*) = 0 AS passed
FROM extract_versions
WHERE is_current NOT IN (true, false)
