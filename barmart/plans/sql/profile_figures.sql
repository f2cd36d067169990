SELECT symbol, beta, volavg AS avg_volume, mktcap AS market_cap, lastdiv, p.range,
       changes AS price_change, dcfdiff, dcf
FROM profiles p
