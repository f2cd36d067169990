SELECT DISTINCT symbol, date,
       md5(coalesce(symbol, '<null>') || '-' || coalesce(strftime(date, '%Y%m%d'), '<null>')) AS bar_id
FROM stock_history
