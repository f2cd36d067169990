SELECT m.* EXCLUDE (scope, date), p.symbol AS company_id, beta, mktcap, lastdiv, p.range, dcf, dcfdiff
FROM metrics m LEFT JOIN profiles p ON p.symbol = m.symbol
WHERE scope = 'rows'
