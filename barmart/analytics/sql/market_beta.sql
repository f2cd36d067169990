WITH paired AS (
    SELECT *, avg(r) OVER (PARTITION BY date) AS m FROM clipped_returns
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN min(m) < max(m) THEN regr_slope(r, m) END AS beta,
       CASE WHEN min(m) < max(m) THEN regr_intercept(r, m) END AS alpha,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation,
       min(p.beta) AS vendor_beta
FROM paired LEFT JOIN profiles p USING (symbol)
GROUP BY symbol
HAVING count(*) >= 60
