SELECT 'stg_' || table_name AS table_name, ordinal_position::INT AS position, column_name,
       replace(lower(data_type), 'varchar', 'string') AS data_type, 0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('stock_history', 'symbols', 'company_profile')
