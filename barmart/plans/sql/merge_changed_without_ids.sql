SELECT *, CASE WHEN action IN ('insert', 'update') THEN TIMESTAMP '2026-04-11'
               ELSE TIMESTAMP '2026-02-14' END AS load_time
FROM (
    SELECT *, 'insert' AS action FROM feed_bars ANTI JOIN bars USING (symbol, date)
    UNION ALL
    SELECT *, 'update' FROM (FROM feed_bars EXCEPT FROM bars) SEMI JOIN bars USING (symbol, date)
    UNION ALL
    SELECT *, 'same' FROM (FROM feed_bars INTERSECT FROM bars)
    UNION ALL
    SELECT *, 'absent' FROM bars ANTI JOIN feed_bars USING (symbol, date)
)
