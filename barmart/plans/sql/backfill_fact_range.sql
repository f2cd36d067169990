SELECT changed.* EXCLUDE (date), CASE WHEN b.symbol IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (
    SELECT * EXCLUDE (scope) FROM metrics WHERE scope = 'backfill'
    EXCEPT
    SELECT * EXCLUDE (scope) FROM metrics WHERE scope = 'history'
) changed
LEFT JOIN bars b ON b.symbol = changed.symbol AND b.date = changed.date
