WITH returns AS (
    SELECT symbol, date, greatest(-0.2, least(0.2, r)) AS own, avg(own) OVER (PARTITION BY date) AS market,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM (
        SELECT symbol, date,
               adjclose::DOUBLE / lag(adjclose::DOUBLE) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
        FROM all_bars WHERE adjclose > 0
    )
    WHERE r IS NOT NULL
),
changes AS (
    SELECT symbol, effective_date AS extracted_at FROM extract_versions
    QUALIFY effective_date > min(effective_date) OVER (PARTITION BY symbol)
),
steps AS (
    SELECT *, n - count(*) FILTER (date < extracted_at::DATE) OVER (PARTITION BY symbol, extracted_at) AS step
    FROM changes LEFT JOIN returns USING (symbol)
),
fits AS (
    SELECT symbol, extracted_at, regr_intercept(own, market) AS alpha, regr_slope(own, market) AS beta
    FROM steps WHERE step BETWEEN -89 AND 0
    GROUP BY symbol, extracted_at
    HAVING count(*) = 90 AND max(market) - min(market) > 1e-12
)
SELECT symbol, extracted_at, alpha, beta,
       CASE WHEN max(step) >= 7 THEN sum(own - alpha - beta * market) FILTER (step BETWEEN 1 AND 7) END AS abnormal_7,
       CASE WHEN max(step) >= 30 THEN sum(own - alpha - beta * market) FILTER (step BETWEEN 1 AND 30) END AS abnormal_30
FROM steps LEFT JOIN fits USING (symbol, extracted_at)
GROUP BY symbol, extracted_at, alpha, beta
