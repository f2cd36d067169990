WITH facts AS (
    SELECT company_id, md5(symbol || '-' || strftime(date, '%Y%m%d') || '-' || company_id) AS fact_id
    FROM all_bars
    SEMI JOIN trading_days USING (date)
    SEMI JOIN latest_listings USING (symbol)
    SEMI JOIN latest_profiles USING (symbol)
    JOIN run_versions USING (symbol)
    WHERE is_current
)
SELECT company_id, symbol, is_current, effective_date, end_date,
       count(fact_id) AS fact_rows, min(fact_id) AS min_fact_id
FROM run_versions LEFT JOIN facts USING (company_id)
GROUP BY ALL
