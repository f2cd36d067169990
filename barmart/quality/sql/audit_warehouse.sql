WITH fact AS (
    SELECT * FROM merged_fact WHERE scope = 'date_key'
), dim_symbol AS (
    SELECT symbol FROM listings UNION SELECT symbol FROM latest_listings
), dim_date AS (
    SELECT DISTINCT strftime(date, '%Y%m%d')::INT AS date_key FROM all_rows
    WHERE date IN (SELECT date FROM bar_days)
       OR date > (SELECT coalesce(max(date), DATE '-infinity') FROM bar_days)
)
SELECT * FROM (VALUES
    ('row_count', 'dim_symbol', (SELECT count(*) FROM dim_symbol)),
    ('row_count', 'dim_company_profile', (SELECT count(*) FROM run_versions)),
    ('row_count', 'dim_date', (SELECT count(*) FROM dim_date)),
    ('row_count', 'fact_stock_history', (SELECT count(*) FROM fact)),
    ('null_key', 'symbol', (SELECT count(*) - count(symbol) FROM fact)),
    ('null_key', 'date_key', (SELECT count(*) - count(date_key) FROM fact)),
    ('orphan', 'symbol', (SELECT count(*) FROM fact ANTI JOIN dim_symbol USING (symbol))),
    ('orphan', 'date_key', (SELECT count(*) FROM fact ANTI JOIN dim_date USING (date_key)))
) AS audits(audit, subject, row_count)
