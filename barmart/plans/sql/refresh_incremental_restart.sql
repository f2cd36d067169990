SELECT symbol, count(*) AS fact_rows, count(*) AS fact_ids, sum(close) AS close_sum,
       (symbol IN (SELECT symbol FROM run_states))::BIGINT AS current_versions
FROM merged_fact
WHERE scope = 'rows'
GROUP BY symbol
