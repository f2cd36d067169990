SELECT * FROM industry_pairs
