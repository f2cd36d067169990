WITH kept AS (
    SELECT *, max(date) OVER (PARTITION BY symbol) AS last_date FROM bars WHERE close > 0 AND adjclose > 0
), latest AS (
    SELECT symbol, last_date, arg_max(close, date) AS close,
           arg_max(adjclose, date) / arg_max(adjclose, date) FILTER (date <= last_date - 30) - 1 AS return_30d,
           arg_max(adjclose, date) / arg_max(adjclose, date) FILTER (date <= last_date - 90) - 1 AS return_90d,
           arg_max(adjclose, date) / arg_max(adjclose, date) FILTER (date <= last_date - 365) - 1 AS return_365d
    FROM kept
    GROUP BY symbol, last_date
), valued AS (
    SELECT latest.*, sector, lastdiv / close AS dividend_yield,
           (close::DECIMAL(38, 8) * 100000000)::HUGEINT AS c, (dcf::DECIMAL(38, 8) * 100000000)::HUGEINT - c AS gap,
           (sign(gap) * ((2 * abs(gap) * 100000000 + c) // (2 * c)))::DECIMAL(29, 0) * 0.00000001 AS dcf_upside
    FROM latest JOIN profiles USING (symbol)
)
SELECT * EXCLUDE (c, gap),
       CASE WHEN sector <> '' AND dcf_upside IS NOT NULL
            THEN rank() OVER (PARTITION BY sector ORDER BY dcf_upside DESC NULLS LAST) END::INT AS upside_rank
FROM valued
