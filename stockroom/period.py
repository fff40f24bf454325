"""Default dates for the reporting period. Every job accepts overrides."""

from datetime import UTC, datetime, timedelta

# The Monday of the first weekly load.
PERIOD_START = datetime(2026, 1, 5, tzinfo=UTC)
# The Monday after the last weekly load, used as the load timestamp and the as-of time for reports.
PERIOD_END = datetime(2026, 3, 30, tzinfo=UTC)
# Models train on data before this cutoff and forecast over the horizon that follows it.
TRAINING_CUT_OFF = datetime(2026, 3, 16, tzinfo=UTC)
FORECAST_HORIZON = timedelta(weeks=2)
MONTH_ENDS = (
    datetime(2026, 2, 1, tzinfo=UTC),
    datetime(2026, 3, 1, tzinfo=UTC),
    datetime(2026, 4, 1, tzinfo=UTC),
)
