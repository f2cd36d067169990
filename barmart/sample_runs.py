"""Parameters for the two sample loads that the built-in queries run.

The first load reads the three vendor sources. The second reads them with the feed and the latest
extracts applied. Run times appear in keys and timestamps, so they are fixed for reproducibility.
"""

from datetime import date, datetime

FIRST_RUN_TIME = datetime(2026, 2, 14)
SECOND_RUN_TIME = datetime(2026, 4, 11)

# A date range well before the second load's restatement window.
BACKFILL_RANGE = (date(2025, 1, 1), date(2025, 6, 30))
