WITH orphans AS (
    SELECT table_name, symbol, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM (
        SELECT 'stock_history' AS table_name, symbol, date FROM stock_history
        UNION ALL
        SELECT 'company_profile', symbol, NULL FROM company_profile
    )
    ANTI JOIN symbols USING (symbol)
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT o.*, min(s.symbol) AS likely_symbol
FROM orphans o
LEFT JOIN symbols s
  ON translate(trim(s.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(o.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
