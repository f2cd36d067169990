WITH distinct_values AS (
    SELECT 'symbols' AS table_name, *
    FROM (UNPIVOT (SELECT symbol, count(DISTINCT [COLUMNS(* EXCLUDE (symbol))]) FROM symbols GROUP BY symbol)
          ON COLUMNS(* EXCLUDE (symbol)) INTO NAME column_name VALUE variants)
    UNION ALL
    SELECT 'company_profile', *
    FROM (UNPIVOT (SELECT symbol, count(DISTINCT [COLUMNS(* EXCLUDE (symbol))]) FROM company_profile GROUP BY symbol)
          ON COLUMNS(* EXCLUDE (symbol)) INTO NAME column_name VALUE variants)
), sizes AS (
    SELECT 'symbols' AS table_name, symbol, count(*) AS row_count, count(DISTINCT s) AS distinct_rows
    FROM symbols s GROUP BY symbol
    UNION ALL
    SELECT 'company_profile', symbol, count(*), count(DISTINCT p) FROM company_profile p GROUP BY symbol
)
SELECT table_name, symbol, row_count, distinct_rows,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (variants > 1), '') AS differing_columns
FROM sizes JOIN distinct_values USING (table_name, symbol)
WHERE row_count > 1
GROUP BY ALL
