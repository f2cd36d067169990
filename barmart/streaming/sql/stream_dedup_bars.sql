SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$')), count(*) AS deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM bar_feed
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
