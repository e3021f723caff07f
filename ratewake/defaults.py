"""Default reporting dates for jobs that are not given one.

No job uses the wall clock to determine its output rows, so every run is reproducible.
"""

from datetime import UTC, date, datetime

TODAY = date(2024, 12, 31)
NOW = datetime(2024, 12, 31, tzinfo=UTC)
FRESHNESS_CHECK_DAY = date(2024, 12, 17)

# No source has observations before this date.
FIRST_OBSERVATION_DAY = date(1999, 1, 1)

# Period-end ingestion cutoffs for versioned and incremental jobs.
HALF_YEAR_CLOSE = datetime(2024, 7, 1, tzinfo=UTC)
THIRD_QUARTER_CLOSE = datetime(2024, 10, 1, tzinfo=UTC)
