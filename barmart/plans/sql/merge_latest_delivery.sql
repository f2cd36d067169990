SELECT * EXCLUDE (arrived_at), count(*) OVER (PARTITION BY symbol, date) AS deliveries
FROM bar_feed
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY arrived_at DESC, feed_id DESC) = 1
UNION ALL BY NAME
SELECT *, 0 AS deliveries FROM bars ANTI JOIN feed_bars USING (symbol, date)
