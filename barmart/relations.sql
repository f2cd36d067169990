-- Relations that the queries' statements share, in DuckDB's dialect. Each may use those above it.
-- DuckDB divides decimals in floating point, so rounded quotients are worked out on whole numbers of
-- hundred-millionths: for d > 0, n / d rounds to sign(n) * ((2 * abs(n) + d) // (2 * d)).

all_rows AS (
    SELECT * FROM stock_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (feed_id, arrived_at) FROM bar_feed
),

bars AS (
    SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
    FROM stock_history WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
),

feed_bars AS (
    SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
    FROM bar_feed WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
),

all_bars AS (
    SELECT symbol, date, max(COLUMNS('^(open|high|low|close|volume|adjclose)$'))
    FROM all_rows WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
),

bar_days AS (
    SELECT date, count(*) AS row_count FROM stock_history WHERE date IS NOT NULL GROUP BY date
),

calendar_days AS (
    SELECT DATE '1950-01-01' + n::INT AS date FROM range(36525) AS days(n)
),

trading_days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_number
    FROM calendar_days
    WHERE isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM market_holidays)
),

trading_bars AS (
    SELECT * FROM bars SEMI JOIN trading_days USING (date)
),

latest_symbol_rows AS (
    SELECT * EXCLUDE (extracted_at) FROM symbol_extracts
    QUALIFY extracted_at = max(extracted_at) OVER ()
),

latest_profile_rows AS (
    SELECT * EXCLUDE (extracted_at) FROM profile_extracts
    QUALIFY extracted_at = max(extracted_at) OVER ()
),

-- The symbols with exactly one distinct listing, profile or tracked state.

listings AS (
    SELECT * FROM (SELECT DISTINCT * FROM symbols WHERE symbol IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol) = 1
),

latest_listings AS (
    SELECT * FROM (SELECT DISTINCT * FROM latest_symbol_rows WHERE symbol IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol) = 1
),

profiles AS (
    SELECT * FROM (SELECT DISTINCT * FROM company_profile WHERE symbol IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol) = 1
),

latest_profiles AS (
    SELECT * FROM (SELECT DISTINCT * FROM latest_profile_rows WHERE symbol IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY symbol) = 1
),

run_states AS (
    SELECT * FROM (
        SELECT DISTINCT symbol, seen_at,
               struct_pack(company_name := companyname, industry, website, description, ceo, sector) AS state
        FROM (
            SELECT *, TIMESTAMP '2026-02-14' AS seen_at FROM company_profile
            UNION ALL
            SELECT *, TIMESTAMP '2026-04-11' FROM latest_profile_rows
        )
        WHERE symbol IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY symbol, seen_at) = 1
),

first_states AS (
    SELECT * FROM run_states WHERE seen_at = TIMESTAMP '2026-02-14'
),

extract_states AS (
    SELECT * FROM (
        SELECT DISTINCT symbol, extracted_at AS seen_at,
               struct_pack(company_name := companyname, industry, website, description, ceo, sector) AS state
        FROM profile_extracts
        WHERE symbol IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY symbol, seen_at) = 1
),

-- Company versions after the two runs, and after all extracts.

run_versions AS (
    SELECT md5(symbol || '-' || strftime(seen_at, '%Y-%m-%d %H:%M:%S.%g')) AS company_id,
           symbol, state.*,
           lead(seen_at) OVER later IS NULL AS is_current,
           seen_at AS effective_date,
           lead(seen_at) OVER later AS end_date
    FROM (
        SELECT * FROM run_states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY seen_at)
    )
    WINDOW later AS (PARTITION BY symbol ORDER BY seen_at)
),

extract_versions AS (
    SELECT md5(symbol || '-' || strftime(seen_at, '%Y-%m-%d %H:%M:%S.%g')) AS company_id,
           symbol, state.*,
           lead(seen_at) OVER later IS NULL AS is_current,
           seen_at AS effective_date,
           lead(seen_at) OVER later AS end_date
    FROM (
        SELECT * FROM extract_states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY seen_at)
    )
    WINDOW later AS (PARTITION BY symbol ORDER BY seen_at)
),

-- The rebuilt fact.

star AS (
    SELECT b.*, strftime(date, '%Y%m%d')::INT AS date_key,
           md5(symbol || '-2026-02-14 00:00:00.000') AS company_id,
           beta, volavg AS avg_volume, mktcap AS market_cap, lastdiv, p.range,
           changes AS price_change, dcfdiff, dcf
    FROM trading_bars b JOIN listings USING (symbol) JOIN profiles p USING (symbol)
),

adjclose_means AS (
    SELECT symbol, date, adjclose,
           (sign(s7) * ((2 * abs(s7) + n7) // (2 * n7)))::DECIMAL(36, 0) * 0.01 AS moving_avg_7_days,
           (sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)))::DECIMAL(36, 0) * 0.01 AS moving_avg_30_days,
           (sign(s90) * ((2 * abs(s90) + n90) // (2 * n90)))::DECIMAL(36, 0) * 0.01 AS moving_avg_90_days
    FROM (
        SELECT symbol, date, adjclose, (adjclose * 100000000)::HUGEINT AS units,
               sum(units) OVER (w ROWS 6 PRECEDING) AS s7,
               sum(units) OVER (w ROWS 29 PRECEDING) AS s30,
               sum(units) OVER (w ROWS 89 PRECEDING) AS s90,
               nullif(count(units) OVER (w ROWS 6 PRECEDING), 0) * 1000000 AS n7,
               nullif(count(units) OVER (w ROWS 29 PRECEDING), 0) * 1000000 AS n30,
               nullif(count(units) OVER (w ROWS 89 PRECEDING), 0) * 1000000 AS n90
        FROM trading_bars
        WINDOW w AS (PARTITION BY symbol ORDER BY date)
    )
),

rebuilt_fact AS (
    SELECT md5(symbol || '-' || date_key || '-' || company_id) AS fact_id, s.*,
           (close::DECIMAL(19, 8) - open)::DECIMAL(19, 8) AS daily_change,
           coalesce((close::DECIMAL(19, 8) - open) / nullif(open, 0), 0) AS daily_change_pct,
           moving_avg_7_days, moving_avg_30_days, moving_avg_90_days
    FROM star s JOIN adjclose_means USING (symbol, date)
),

-- The incremental fact. A scope is the set of bars that one load sees.

first_mark AS (
    SELECT max(date) AS mark_date, coalesce(strftime(max(date), '%Y%m%d')::INT, 0) AS mark FROM bars
),

scoped_bars AS (
    SELECT 'history' AS scope, * FROM bars
    UNION ALL
    SELECT 'rows', * FROM all_bars
    UNION ALL
    SELECT 'date_key', * FROM all_bars
    WHERE strftime(date, '%Y%m%d')::INT >= (SELECT mark - 178 FROM first_mark)
    UNION ALL
    SELECT 'backfill', * FROM all_bars WHERE date BETWEEN '2025-01-01' AND '2025-06-30'
    UNION ALL
    SELECT 'backfill', * FROM bars WHERE date NOT BETWEEN '2025-01-01' AND '2025-06-30'
),

metrics AS (
    SELECT scope, symbol, date, strftime(date, '%Y%m%d')::INT AS date_key,
           open, high, low, close, volume, adjclose,
           (COLUMNS('^(daily|moving)_')::DECIMAL(29, 0) * 0.00000001)::DECIMAL(18, 8)
    FROM (
        SELECT *, units - last AS daily_change,
               CASE WHEN coalesce(last, 0) = 0 THEN 0
                    ELSE sign(units - last) * sign(last)
                         * ((2 * abs(units - last) * 10000000000 + abs(last)) // (2 * abs(last)))
               END AS daily_change_pct,
               sign(s7) * ((2 * abs(s7) + n7) // (2 * n7)) AS moving_avg_7_day,
               sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)) AS moving_avg_30_day,
               sign(s90) * ((2 * abs(s90) + n90) // (2 * n90)) AS moving_avg_90_day
        FROM (
            SELECT *, (close::DECIMAL(38, 8) * 100000000)::HUGEINT AS units,
                   lag(units) OVER w AS last,
                   sum(units) OVER (w ROWS 6 PRECEDING) AS s7,
                   sum(units) OVER (w ROWS 29 PRECEDING) AS s30,
                   sum(units) OVER (w ROWS 89 PRECEDING) AS s90,
                   nullif(count(units) OVER (w ROWS 6 PRECEDING), 0) AS n7,
                   nullif(count(units) OVER (w ROWS 29 PRECEDING), 0) AS n30,
                   nullif(count(units) OVER (w ROWS 89 PRECEDING), 0) AS n90
            FROM scoped_bars
            WINDOW w AS (PARTITION BY scope, symbol ORDER BY date)
        )
    )
),

restated AS (
    SELECT * FROM metrics
    WHERE (scope = 'rows' AND coalesce(date >= (SELECT mark_date - 89 FROM first_mark), true))
       OR (scope = 'date_key' AND date_key >= (SELECT mark - 89 FROM first_mark))
),

first_fact AS (
    SELECT m.* EXCLUDE (scope, date), p.symbol AS company_id, beta, mktcap, lastdiv, p.range, dcf, dcfdiff
    FROM metrics m LEFT JOIN profiles p ON p.symbol = m.symbol
    WHERE scope = 'history'
),

second_fact AS (
    SELECT * EXCLUDE (run_time), min(run_time) AS load_time
    FROM (
        SELECT *, unnest(['rows', 'date_key']) AS scope, TIMESTAMP '2026-02-14' AS run_time FROM first_fact
        UNION ALL BY NAME
        SELECT r.* EXCLUDE (date), p.symbol AS company_id, beta, mktcap, lastdiv, p.range, dcf, dcfdiff,
               TIMESTAMP '2026-04-11' AS run_time
        FROM restated r LEFT JOIN latest_profiles p ON p.symbol = r.symbol
    )
    GROUP BY ALL
),

merged_fact AS (
    SELECT * FROM second_fact
    QUALIFY load_time = max(load_time) OVER (PARTITION BY scope, symbol, date_key)
),

-- Checks of single bars, and returns.

bar_faults AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN symbol IS NULL THEN 'symbol:not_null'
             WHEN symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL)
             THEN 'symbol:relationships' END,
        CASE WHEN date IS NULL THEN 'date:not_null' END,
        CASE WHEN open IS NULL THEN 'open:not_null' WHEN open < 0 THEN 'open:accepted_range' END,
        CASE WHEN high IS NULL THEN 'high:not_null' WHEN high < 0 THEN 'high:accepted_range' END,
        CASE WHEN low IS NULL THEN 'low:not_null' WHEN low < 0 THEN 'low:accepted_range' END,
        CASE WHEN close IS NULL THEN 'close:not_null' WHEN close < 0 THEN 'close:accepted_range' END,
        CASE WHEN volume IS NULL THEN 'volume:not_null' WHEN volume < 0 THEN 'volume:accepted_range' END,
        CASE WHEN adjclose IS NULL THEN 'adjclose:not_null' WHEN adjclose < 0 THEN 'adjclose:accepted_range' END
    ], lambda fault: fault IS NOT NULL)) AS faults
    FROM stock_history
),

plain_returns AS (
    SELECT symbol, date,
           adjclose::DOUBLE / lag(adjclose::DOUBLE) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
    FROM bars WHERE adjclose > 0
),

clipped_returns AS (
    SELECT symbol, date, greatest(-0.2, least(0.2, r)) AS r FROM plain_returns WHERE r IS NOT NULL
),

industry_returns AS (
    SELECT symbol, industry, date, r FROM clipped_returns JOIN profiles USING (symbol) WHERE industry <> ''
),

industry_pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry, count(*) AS shared_days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM industry_returns a JOIN industry_returns b USING (industry, date)
    WHERE a.symbol < b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60
)
