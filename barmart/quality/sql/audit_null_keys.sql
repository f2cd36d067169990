SELECT 'null_key' AS audit, unnest(['symbol', 'date_key']) AS subject,
       unnest([count(*) - count(symbol), count(*) - count(date_key)]) AS row_count
FROM first_fact
