SELECT 'orphan' AS audit, * FROM (VALUES
    ('symbol', (SELECT count(*) FROM bars ANTI JOIN listings USING (symbol))),
    ('date_key', (SELECT count(*) FROM bars ANTI JOIN bar_days USING (date)))
) AS counts(subject, row_count)
