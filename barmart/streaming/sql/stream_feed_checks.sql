SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (has_null) AS null_rows, count(*) FILTER (is_negative) AS negative_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(*) FILTER (has_null OR is_negative OR is_orphan) AS failed_rows
FROM (
    SELECT arrived_at,
           symbol IS NULL OR date IS NULL OR list_count([open, high, low, close, volume, adjclose]) < 6 AS has_null,
           least(open, high, low, close, volume, adjclose) < 0 AS is_negative,
           symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL) AS is_orphan
    FROM bar_feed
)
GROUP BY ALL
