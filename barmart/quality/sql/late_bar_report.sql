SELECT arrived_at::DATE AS arrival_day,
       CASE WHEN f.symbol IS NULL OR f.date IS NULL THEN 'unkeyed'
            WHEN mark_date IS NULL OR f.date > mark_date THEN 'new'
            WHEN f.date >= mark_date - 89 THEN 'restated'
            ELSE 'lost' END AS fate,
       count(*) AS row_count, count(b.symbol) AS known_rows,
       max(arrived_at::DATE - f.date)::INT AS max_delay_days
FROM (SELECT *, (SELECT mark_date FROM first_mark) AS mark_date FROM bar_feed) f
LEFT JOIN bars b ON b.symbol = f.symbol AND b.date = f.date
GROUP BY ALL
