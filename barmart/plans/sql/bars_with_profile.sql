SELECT b.*, p.symbol AS company_id, beta, mktcap, lastdiv, p.range, dcf, dcfdiff
FROM bars b LEFT JOIN profiles p ON p.symbol = b.symbol
