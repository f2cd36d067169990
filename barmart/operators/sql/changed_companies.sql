SELECT a.symbol, a.state IS DISTINCT FROM b.state AS is_changed
FROM run_states a JOIN run_states b ON a.symbol = b.symbol AND a.seen_at < b.seen_at
