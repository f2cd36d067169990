WITH layout AS (
    SELECT 'stg_symbols' AS view_name, column_name, column_type, row_number() OVER () AS position,
           (SELECT count(*) FROM symbol_extracts) AS row_count
    FROM (DESCRIBE symbol_extracts)
    UNION ALL
    SELECT 'stg_company_profile', column_name, column_type, row_number() OVER (),
           (SELECT count(*) FROM profile_extracts)
    FROM (DESCRIBE profile_extracts)
),
cells AS (
    SELECT 'stg_symbols' AS view_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM symbol_extracts) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_company_profile', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM profile_extracts) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT view_name, column_name, position::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       column_name <> 'extracted_at' AS is_declared,
       row_count, row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM layout LEFT JOIN cells USING (view_name, column_name)
GROUP BY view_name, column_name, position, column_type, row_count
