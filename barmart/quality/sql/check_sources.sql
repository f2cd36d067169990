WITH counts(table_name, check_name, column_name, failures) AS (
    SELECT 'stock_history', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM stock_history) ON COLUMNS(*))
    UNION ALL
    SELECT 'symbols', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM symbols) ON COLUMNS(*))
    UNION ALL
    SELECT 'company_profile', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['symbol', 'companyname'])) FROM company_profile)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'stock_history', 'accepted_range', *
    FROM (UNPIVOT (SELECT count(if(COLUMNS(* EXCLUDE (symbol, date)) < 0, 1, NULL)) FROM stock_history)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'company_profile', 'accepted_range', *
    FROM (UNPIVOT (SELECT count(if(COLUMNS(['mktcap', 'volavg', 'price']) < 0, 1, NULL)) FROM company_profile)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'symbols', 'unique', 'symbol', count(symbol)
    FROM (SELECT symbol FROM symbols GROUP BY symbol HAVING count(*) > 1)
    UNION ALL
    SELECT 'company_profile', 'unique', 'symbol', count(symbol)
    FROM (SELECT symbol FROM company_profile GROUP BY symbol HAVING count(*) > 1)
    UNION ALL
    SELECT 'stock_history', 'relationships', 'symbol', count(symbol)
    FROM stock_history ANTI JOIN symbols USING (symbol)
)
SELECT *, 'error' AS severity, failures = 0 AS passed FROM counts
