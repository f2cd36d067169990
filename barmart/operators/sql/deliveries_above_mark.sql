SELECT * FROM bar_feed WHERE strftime(date, '%Y%m%d')::INT > (SELECT mark FROM first_mark)
