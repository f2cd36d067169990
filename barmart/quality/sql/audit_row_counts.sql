SELECT 'row_count' AS audit, * FROM (VALUES
    ('dim_symbol', (SELECT count(*) FROM listings)),
    ('dim_company_profile', (SELECT count(*) FROM first_states)),
    ('dim_date', (SELECT count(*) FROM bar_days)),
    ('fact_stock_history', (SELECT count(*) FROM bars))
) AS counts(subject, row_count)
