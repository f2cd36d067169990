WITH final_bars AS (
    SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
    FROM (
        SELECT * FROM stock_history
        UNION ALL BY NAME
        SELECT * FROM bar_feed WHERE arrived_at::DATE = (SELECT min(arrived_at)::DATE FROM bar_feed)
    )
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY symbol, date
)
SELECT strftime(f.date, '%Y%m')::INT AS month, count(b.symbol) AS rows_before, count(*) AS rows_after,
       sum(f.close) AS close_sum, bool_or(f IS DISTINCT FROM b) AS rewritten
FROM final_bars f LEFT JOIN bars b ON b.symbol = f.symbol AND b.date = f.date
GROUP BY ALL
