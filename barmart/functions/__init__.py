"""Column expressions for dates, the trading calendar, keys, exact decimals and price changes."""
