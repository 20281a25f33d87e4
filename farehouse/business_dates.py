"""Default job dates, all in UTC.

No job reads the wall clock, so reruns are deterministic. A scheduler overrides these defaults
with its own run dates.
"""

from datetime import date, datetime, time

FIRST_BUSINESS_DAY = date(2026, 1, 1)
LAST_BUSINESS_DAY = date(2026, 5, 19)

DAILY_RUN_TIME = time(1)
FIRST_RUN_AT = datetime(2026, 4, 30, 1)
SECOND_RUN_AT = datetime(2026, 5, 10, 1)
LAST_SYNC_AT = datetime(2026, 5, 20, 1)

# Sync-time cutoffs for three successive incremental runs; None means no cutoff.
RUN_CUTOFFS = (FIRST_RUN_AT, SECOND_RUN_AT, None)
NIGHTLY_RUNS = (*(datetime(2026, 5, day, 1) for day in (13, 14, 15)), LAST_SYNC_AT)

# Models are trained on data before these dates and applied to the data that follows.
TRAINING_CUTOFF = date(2026, 4, 30)
CHURN_CUTOFF = date(2026, 4, 22)
FORECAST_START = date(2026, 5, 6)
