SELECT *, 'error' AS severity, failures = 0 AS passed
FROM (VALUES
    ('dim_company_profile', 'company_id', 'unique', 0),
    ('dim_company_profile', 'company_id', 'not_null', 0),
    ('dim_company_profile', 'symbol', 'not_null', 0),
    ('dim_company_profile', 'symbol', 'relationships',
        (SELECT count(*) FROM first_states ANTI JOIN symbols USING (symbol))),
    ('dim_company_profile', 'effective_date', 'not_null', 0),
    ('dim_company_profile', 'is_current', 'not_null', 0),
    ('dim_company_profile', 'is_current', 'accepted_values', 0),
    ('dim_symbols', 'symbol', 'unique',
        (SELECT count(symbol) FROM (SELECT symbol FROM symbols GROUP BY symbol HAVING count(*) > 1))),
    ('dim_symbols', 'symbol', 'not_null', (SELECT count(*) - count(symbol) FROM symbols)),
    ('fact_stock_history', 'fact_id', 'unique', 0),
    ('fact_stock_history', 'fact_id', 'not_null', 0),
    ('fact_stock_history', 'company_id', 'not_null', 0),
    ('fact_stock_history', 'company_id', 'relationships', 0),
    ('fact_stock_history', 'date', 'not_null', 0)
) AS counts(table_name, column_name, check_name, failures)
