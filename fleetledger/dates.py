"""Default as-of dates for point-in-time jobs."""

from datetime import datetime

# The current and previous month-end closes.
PERIOD_CLOSE = datetime(2025, 9, 1)
PREVIOUS_PERIOD_CLOSE = datetime(2025, 8, 1)

# Time of the catch-up load for the week of snapshots after the close.
CATCH_UP = datetime(2025, 9, 8)

# Train/test cutoffs: models train on data known before these dates and are tested on later data.
TRAINING_END = datetime(2025, 7, 1)
FORECAST_START = datetime(2025, 8, 4)

# The day after the last landed run, and the rollback cutoff.
AFTER_LAST_RUN = datetime(2025, 9, 11)
WEEK_BEFORE_CLOSE = datetime(2025, 8, 25)

# Personal data is retained for clients active since this date.
RETENTION_START = datetime(2025, 4, 1)
