SELECT * FROM feed_bars ANTI JOIN bars USING (symbol, date)
