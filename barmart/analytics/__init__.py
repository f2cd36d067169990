"""Market analytics. Unless otherwise noted, ``bars`` has one row per symbol and date."""
