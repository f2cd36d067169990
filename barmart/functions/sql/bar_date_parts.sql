SELECT *, dayofweek(date)::INT AS day_of_week, strftime(date, '%a') AS day_of_week_name,
       day(date)::INT AS day_of_month, dayofyear(date)::INT AS day_of_year,
       week(date)::INT AS week_of_year, month(date)::INT AS month_number, strftime(date, '%b') AS month_name,
       quarter(date)::INT AS quarter, year(date)::INT AS year
FROM bar_days
