WITH prices AS (
    SELECT symbol, date_trunc('month', date) AS month, (arg_max(adjclose, date) * 100000000)::HUGEINT AS price
    FROM bars WHERE adjclose > 0 GROUP BY ALL
), scored AS (
    SELECT p.symbol, p.month, later.price / p.price - 1 AS next_return,
           p.price - past.price AS gain,
           sign(gain) * ((2 * abs(gain) * 100000000 + past.price) // (2 * past.price)) AS units,
           units::DECIMAL(29, 0) * 0.00000001 AS score
    FROM prices p
    JOIN prices past ON past.symbol = p.symbol AND past.month = p.month - INTERVAL 3 MONTHS
    LEFT JOIN prices later ON later.symbol = p.symbol AND later.month = p.month + INTERVAL 1 MONTH
), ranked AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY month ORDER BY score, symbol) - 1)
              // count(*) OVER (PARTITION BY month) + 1 AS decile
    FROM scored
)
SELECT strftime(month, '%Y%m')::INT AS month, decile::INT AS decile, count(*) AS symbol_count,
       min(score) AS min_score, max(score) AS max_score,
       count(next_return) AS next_count, avg(next_return) AS next_return
FROM ranked
GROUP BY ALL
