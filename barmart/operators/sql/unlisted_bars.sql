SELECT * FROM bars ANTI JOIN symbols USING (symbol)
