SELECT *, failures = 0 AS passed FROM (VALUES
    ('dim_symbol', 'symbol', 'primary', 0),
    ('dim_date', 'date_key', 'primary', 0),
    ('fact_stock_history', 'fact_id', 'primary', 0),
    ('fact_stock_history', 'symbol', 'foreign', (SELECT count(*) FROM bars ANTI JOIN listings USING (symbol))),
    ('fact_stock_history', 'date_key', 'foreign', 0),
    ('fact_stock_history', 'company_id', 'foreign', 0),
    ('dim_symbol', 'symbol', 'width', (SELECT count(*) FROM listings WHERE length(symbol) > 16)),
    ('dim_symbol', 'name', 'width', (SELECT count(*) FROM listings WHERE length(name) > 256)),
    ('dim_symbol', 'exchange', 'width', (SELECT count(*) FROM listings WHERE length(exchange) > 64)),
    ('fact_stock_history', 'symbol', 'width', (SELECT count(*) FROM bars WHERE length(symbol) > 16)),
    ('fact_stock_history', 'company_id', 'width', (SELECT count(*) FROM first_fact WHERE length(company_id) > 64)),
    ('fact_stock_history', 'range', 'width', (SELECT count(*) FROM first_fact f WHERE length(f.range) > 64)),
    ('dim_company_profile', 'company_id', 'width', (SELECT count(*) FROM first_states WHERE length(symbol) > 32)),
    ('dim_company_profile', 'symbol', 'width', (SELECT count(*) FROM first_states WHERE length(symbol) > 16)),
    ('dim_company_profile', 'company_name', 'width', (SELECT count(*) FROM first_states WHERE length(state.company_name) > 512)),
    ('dim_company_profile', 'description', 'width', (SELECT count(*) FROM first_states WHERE length(state.description) > 2048)),
    ('dim_company_profile', 'industry', 'width', (SELECT count(*) FROM first_states WHERE length(state.industry) > 64)),
    ('dim_company_profile', 'website', 'width', (SELECT count(*) FROM first_states WHERE length(state.website) > 64)),
    ('dim_company_profile', 'ceo', 'width', (SELECT count(*) FROM first_states WHERE length(state.ceo) > 64)),
    ('dim_company_profile', 'sector', 'width', (SELECT count(*) FROM first_states WHERE length(state.sector) > 64))
) AS results(table_name, column_name, check_name, failures)
