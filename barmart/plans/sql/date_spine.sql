SELECT date AS full_date, coalesce(row_count, 0) AS row_count
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM bar_days)
LEFT JOIN bar_days USING (date)
