SELECT * FROM latest_listings
UNION ALL
SELECT * FROM listings ANTI JOIN latest_listings USING (symbol)
