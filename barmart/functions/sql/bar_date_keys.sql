SELECT *, strftime(date, '%Y%m%d')::INT AS date_key FROM bar_days
