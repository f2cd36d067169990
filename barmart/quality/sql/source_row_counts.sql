SELECT 'row_count' AS audit, * FROM (VALUES
    ('stock_history', (SELECT count(*) FROM stock_history)),
    ('symbols', (SELECT count(*) FROM symbols)),
    ('company_profile', (SELECT count(*) FROM company_profile))
) AS counts(subject, row_count)
